"""Star schema definition: one fact table and three dimensions, with their types, keys and constraints."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

MIN_RATING, MAX_RATING = 1, 5
RATING_VALUES = range(MIN_RATING, MAX_RATING + 1)
UNKNOWN_RELEASE_YEAR = 1800

STAGED_SCHEMA = "seq bigint, delivered_on date, movie_id bigint, customer_id bigint, rating int, rating_date string"


@dataclass(frozen=True)
class Field:
    """A column definition and the constraints enforced on it at load time."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition, including its CSV export format and SQL database indexes."""

    name: str
    label: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    export_order: tuple[str, ...] | None = None
    quoted: bool = False
    indexes: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def export_columns(self) -> list[str]:
        return list(self.export_order or self.columns)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name, in table order, and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )


DIM_PELICULA = Table(
    name="dim_pelicula",
    label="Dimensión Película",
    comment="Movies of the catalogue, rated or not",
    fields=(
        Field("movie_id", "bigint"),
        Field("title", "string", max_length=255),
        Field("year_of_release", "smallint", nullable=True),
    ),
    key=("movie_id",),
    export_order=("movie_id", "year_of_release", "title"),
    quoted=True,
    indexes=(("year_of_release",),),
)

DIM_USUARIO = Table(
    name="dim_usuario",
    label="Dimensión Usuario",
    comment="Customers seen in any delivery, known only by id",
    fields=(Field("customer_id", "bigint"),),
    key=("customer_id",),
)

DIM_FECHA = Table(
    name="dim_fecha",
    label="Dimensión Fecha",
    comment="Days seen in any delivery, with year, quarter, month and ISO week",
    fields=(
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "smallint"),
        Field("quarter", "tinyint"),
        Field("month", "tinyint"),
        Field("day", "tinyint"),
        Field("week_of_year", "tinyint"),
    ),
    key=("date_key",),
    indexes=(("year",), ("year", "month"), ("year", "quarter"), ("full_date",)),
)

FACT_RATING = Table(
    name="fact_rating",
    label="Tabla Hechos Rating",
    comment="One rating by one customer of one movie on one day",
    fields=(
        Field("customer_id", "bigint"),
        Field("movie_id", "bigint"),
        Field("date_key", "int"),
        Field("rating_value", "tinyint", bounds=(MIN_RATING, MAX_RATING)),
    ),
    key=("customer_id", "movie_id", "date_key"),
    indexes=(("movie_id",), ("date_key",), ("rating_value",)),
)

DIMENSIONS = (DIM_PELICULA, DIM_USUARIO, DIM_FECHA)
STAR_TABLES = (*DIMENSIONS, FACT_RATING)


class StarSchema(NamedTuple):
    """The DataFrames of the four star schema tables."""

    dim_pelicula: DataFrame
    dim_usuario: DataFrame
    dim_fecha: DataFrame
    fact_rating: DataFrame

    def rows(self, table: Table) -> DataFrame:
        return getattr(self, table.name)


class ValidationResult(NamedTuple):
    """Input split into valid and rejected rows. Rejected rows include a `reason` column."""

    kept: DataFrame
    rejected: DataFrame
