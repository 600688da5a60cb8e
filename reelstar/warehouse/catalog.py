"""Store the star schema as Spark catalog tables so it can be queried with SQL."""

from pyspark.sql import DataFrame, SparkSession

from reelstar.schema import STAR_TABLES, StarSchema, Table
from reelstar.warehouse.base import Warehouse, write_dimensions_first
from reelstar.warehouse.layout import apply_write_layout


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a catalog database. Tables are unavailable during a refresh."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        """Create `database` if it does not exist, at `location` or the catalog's default location."""
        self._spark = spark
        self._database = database
        location_clause = "" if location is None else " LOCATION :location"
        statement = (
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database){location_clause}"
        )
        spark.sql(statement, {"database": database, "location": location})

    def publish(self, star: StarSchema) -> None:
        """Drop the fact table, then the dimensions, and recreate them. `star` must not read from these tables."""
        for table in reversed(STAR_TABLES):
            self._spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)",
                {"name": self.table_name(table)},
            )
        write_dimensions_first(star, self.create)

    def create(self, table: Table, df: DataFrame) -> None:
        name = self.table_name(table)
        apply_write_layout(table, df).select(*table.columns).write.format(
            "parquet"
        ).saveAsTable(name)
        self._spark.sql(f"COMMENT ON TABLE {name} IS '{table.comment}'")

    def read(self) -> StarSchema:
        return StarSchema(
            *(self._spark.table(self.table_name(table)) for table in STAR_TABLES)
        )

    def table_name(self, table: Table) -> str:
        return f"{self._database}.{table.name}"
