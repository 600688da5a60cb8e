"""End-to-end pipeline from raw files to the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from reelstar.analytics.reports import standard_reports
from reelstar.parallel import map_concurrently
from reelstar.plans.etl import EtlOptions, run_etl
from reelstar.plans.load import load_warehouse
from reelstar.scratch import scratch_scope, write_and_read
from reelstar.sources.text_files import Paths
from reelstar.warehouse.base import Warehouse

REPORTS = "reports"


def run_end_to_end(
    spark: SparkSession,
    rating_paths: Paths,
    title_path: str,
    output_path: str,
    warehouse: Warehouse,
    options: EtlOptions = EtlOptions(),
) -> dict[str, DataFrame]:
    """Run the ETL, load its exports into `warehouse`, then write the five reports and return them by name.

    The exports, the malformed and rejected lines, and `reports/` are written under `output_path`.
    """
    run_etl(spark, rating_paths, title_path, output_path, options)
    # Skip row counts here, as the first report counts the loaded tables.
    load_warehouse(spark, output_path, warehouse, counted=False)

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, write_and_read(reports[name], f"{output_path}/{REPORTS}/{name}")

    with scratch_scope(spark):
        reports = standard_reports(warehouse.read())
        return dict(map_concurrently(spark, write_report, list(reports)))
