"""Store the star schema as versioned Parquet, published atomically and laid out for data skipping."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstar.parallel import map_concurrently
from reelstar.schema import FACT_RATING, STAR_TABLES, StarSchema, Table
from reelstar.warehouse.base import Warehouse, write_dimensions_first
from reelstar.warehouse.layout import (
    UNKNOWN_YEAR,
    VALID_YEARS,
    apply_write_layout,
    partition_column,
)
from reelstar.warehouse.versions import Draft, Snapshot


class ParquetWarehouse(Warehouse):
    """A file-based warehouse. Readers see a consistent snapshot of all tables, and old versions remain readable."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def snapshot(self, version: int | None = None) -> Snapshot:
        return Snapshot.open(self._spark, self._root, version)

    def publish(self, star: StarSchema) -> None:
        self.prepare(star).commit()

    def prepare(self, star: StarSchema) -> Draft:
        """Write all four tables to a draft. They become visible to readers only when it is committed."""
        draft = self.snapshot().edit()
        write_dimensions_first(star, lambda table, df: _replace(draft, table, df))
        return draft

    def publish_tables(self, tables: Mapping[Table, DataFrame]) -> Snapshot:
        """Overwrite the given tables in a single commit, leaving the others unchanged."""
        draft = self.snapshot().edit()
        map_concurrently(
            self._spark,
            lambda table: _replace(draft, table, tables[table]),
            list(tables),
        )
        return draft.commit()

    def read(self, version: int | None = None) -> StarSchema:
        snapshot = self.snapshot(version)
        return StarSchema(*(snapshot.read(table.name) for table in STAR_TABLES))

    def facts_between(self, first_key: int, last_key: int) -> DataFrame:
        """Return the facts in an inclusive range of date keys, pruning the partitions of other years."""
        years = [
            year
            for year in VALID_YEARS
            if first_key // 10000 <= year <= last_key // 10000
        ]
        facts = self.snapshot().read(FACT_RATING.name, [UNKNOWN_YEAR, *years])
        return facts.where(col("date_key").between(first_key, last_key))


def _replace(draft: Draft, table: Table, df: DataFrame) -> None:
    draft.replace(table.name, apply_write_layout(table, df), partition_column(table))
