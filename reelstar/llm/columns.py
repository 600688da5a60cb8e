"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, transform, xxhash64

ROW_KEY = ("id_key", "text_key")
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark would otherwise re-evaluate it for every reference and, inside a lambda, for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand the fields of `struct` into columns, evaluating it once regardless of downstream filters."""
    return inline(array(struct))


def id_key() -> Column:
    """Return `doc_id` as a non-null key that sorts null ids last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, a composite key that distinguishes documents even with null or duplicate ids."""
    return [id_key().alias("id_key"), xxhash64("text").alias("text_key")]


def pack_row() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions. Select `row.*` to unpack it."""
    return F.struct("*").alias("row")
