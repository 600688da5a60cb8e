"""Access to a dataset folder, whose Parquet tables archive deliveries and previous loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode, lit

from reelstar.functions.text import LATIN_1, UTF_8
from reelstar.parallel import map_concurrently
from reelstar.schema import (
    DIM_FECHA,
    DIM_PELICULA,
    DIM_USUARIO,
    FACT_RATING,
    STAGED_SCHEMA,
    STAR_TABLES,
    Table,
)
from reelstar.sources.csv_exports import export_path
from reelstar.sources.text_files import LINE_SCHEMA, write_parts
from reelstar.sources.titles import TITLE_FILE_NO

SCHEMAS = {
    "rating_lines": LINE_SCHEMA,
    "title_lines": "line_no bigint, line_bytes binary",
    "staged_ratings": STAGED_SCHEMA,
    "movie_csv": LINE_SCHEMA,
    "user_csv": LINE_SCHEMA,
    "date_csv": LINE_SCHEMA,
    "fact_csv": LINE_SCHEMA,
    "stored_ratings": FACT_RATING.schema,
    "stored_movies": DIM_PELICULA.schema,
    "probe_lines": LINE_SCHEMA,
    "qualifying_lines": LINE_SCHEMA,
}

_EXPORTS = {
    DIM_PELICULA: "movie_csv",
    DIM_USUARIO: "user_csv",
    DIM_FECHA: "date_csv",
    FACT_RATING: "fact_csv",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables at `<folder>/<name>.parquet` and restores archived line tables as text files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def staged_ratings(self) -> DataFrame:
        return self.table("staged_ratings")

    @property
    def stored_ratings(self) -> DataFrame:
        return self.table("stored_ratings")

    @property
    def stored_movies(self) -> DataFrame:
        return self.table("stored_movies")

    @property
    def rating_lines(self) -> DataFrame:
        return self.table("rating_lines")

    @property
    def probe_lines(self) -> DataFrame:
        return self.table("probe_lines")

    @property
    def qualifying_lines(self) -> DataFrame:
        return self.table("qualifying_lines")

    @property
    def title_lines(self) -> DataFrame:
        """The decoded title file as a line table."""
        file_no = lit(TITLE_FILE_NO).cast("bigint").alias("file_no")
        return self.table("title_lines").select(
            file_no, "line_no", decode("line_bytes", LATIN_1).alias("line_text")
        )

    def export_lines(self, table: Table) -> DataFrame:
        """Return a warehouse table's CSV export as a line table."""
        return self.table(_EXPORTS[table])

    def restore_raw_files(self, target_dir: str) -> tuple[dict[int, str], str]:
        """Write the rating files and the title file as Latin-1 text and return the ETL input paths."""
        line_tables = {"ratings": self.rating_lines, "titles": self.title_lines}

        def restore(name: str) -> dict[int, str]:
            return write_parts(line_tables[name], f"{target_dir}/{name}", LATIN_1)

        rating_paths, title_paths = map_concurrently(
            self.spark, restore, list(line_tables)
        )
        return rating_paths, title_paths.get(TITLE_FILE_NO, f"{target_dir}/titles")

    def restore_exports(
        self, target_dir: str, tables: tuple[Table, ...] = STAR_TABLES
    ) -> str:
        """Write CSV exports to `target_dir` in the layout the load expects and return that folder."""

        def restore(table: Table) -> None:
            write_parts(self.export_lines(table), export_path(target_dir, table), UTF_8)

        map_concurrently(self.spark, restore, tables)
        return target_dir
