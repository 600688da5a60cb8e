"""Validation and deduplication rules that turn staged ratings into facts.

A staged row has `seq` (its unique sequence number in load order), `delivered_on`, `movie_id`, `customer_id`,
`rating` and `rating_date`, the raw date string as delivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelstar.functions.dates import date_key, parse_date
from reelstar.operators.grouping import aggregate_in_bounded_tasks
from reelstar.operators.joins import lookup
from reelstar.operators.keys import first_per_key
from reelstar.schema import FACT_RATING, MAX_RATING, MIN_RATING, ValidationResult
from reelstar.scratch import write_and_read

_VALIDATION_RULES = {
    "missing_value": "movie_id IS NOT NULL AND customer_id IS NOT NULL AND rating IS NOT NULL",
    "bad_date": "full_date IS NOT NULL",
    "range": f"rating >= {MIN_RATING} AND rating <= {MAX_RATING}",
}
IS_VALID = " AND ".join(_VALIDATION_RULES.values())
_REJECT_REASON_CASES = " ".join(
    f"WHEN NOT ({rule}) THEN '{reason}'" for reason, rule in _VALIDATION_RULES.items()
)


def with_full_date(
    staged: DataFrame, fallback_formats: Sequence[str] = ()
) -> DataFrame:
    """Add `full_date`, parsed from `rating_date`, or null if it cannot be parsed."""
    return staged.withColumn("full_date", parse_date("rating_date", fallback_formats))


def get_invalid_rows(staged: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with the first failed rule as `reason`."""
    validated = with_full_date(staged).selectExpr(
        *staged.columns, f"CASE {_REJECT_REASON_CASES} END AS reason"
    )
    return validated.where("reason IS NOT NULL")


def get_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the rows with both IDs, a rating from 1 to 5 and a valid date, including duplicates.

    Adds `full_date`, `date_key` and `rating_value`.
    """
    # After the filter, a plain cast gives the same date and avoids validating the format a second time.
    valid = with_full_date(staged).where(IS_VALID)
    dated = valid.withColumn("full_date", expr("try_cast(rating_date AS date)"))
    return dated.withColumns(
        {"date_key": date_key("full_date"), "rating_value": expr("tinyint(rating)")}
    )


def get_deduplicated_facts(staged: DataFrame) -> DataFrame:
    """Return the first valid row in load order for each customer, movie and date."""
    keys = ["customer_id", "movie_id", "full_date"]
    valid = get_valid_rows(staged).select(*keys, "rating_value", "seq", "delivered_on")
    deduplicated = aggregate_in_bounded_tasks(
        valid, "customer_id", lambda df: first_per_key(df, keys, ["seq"]), staged
    )
    return deduplicated.drop("copies").withColumn("date_key", date_key("full_date"))


def latest_ratings(staged: DataFrame) -> DataFrame:
    """Return the `rating_value` of the most recent fact for each customer and movie."""
    # Date and seq are packed into one decimal, since ordering by a struct would force a sort.
    latest_value = expr(f"max_by(rating_value, unix_date(full_date) * {2**64}BD - seq)")

    def aggregate_latest(valid: DataFrame) -> DataFrame:
        return valid.groupBy("customer_id", "movie_id").agg(
            latest_value.alias("rating_value")
        )

    return aggregate_in_bounded_tasks(
        get_valid_rows(staged), "customer_id", aggregate_latest, staged
    )


def get_rated_pairs(staged: DataFrame) -> DataFrame:
    """Return the distinct (`customer_id`, `movie_id`) pairs among the valid rows."""
    pairs = get_valid_rows(staged).select("customer_id", "movie_id")
    return aggregate_in_bounded_tasks(
        pairs, "customer_id", lambda df: df.distinct(), staged
    )


def split_staging(staged: DataFrame, output_dir: str) -> ValidationResult:
    """Split staging into `kept` and `rejected` tables under `output_dir`. Scans the input twice.

    Kept rows are the deduplicated facts, with the row count per key in `copies`. Rejected rows have a `reason`;
    for a `duplicate`, `kept_seq` identifies the row that was kept.
    """
    valid = get_valid_rows(staged).select(*FACT_RATING.columns, "seq")
    facts = write_and_read(
        first_per_key(valid, FACT_RATING.key, ["seq"]), f"{output_dir}/kept"
    )
    duplicate_keys = facts.where("copies > 1").selectExpr(
        *FACT_RATING.key, "seq AS kept_seq"
    )
    joined = lookup(
        with_full_date(staged).withColumn("date_key", date_key("full_date")),
        duplicate_keys,
        FACT_RATING.key,
        "left",
    )
    reason = expr(
        f"CASE {_REJECT_REASON_CASES} WHEN seq != kept_seq THEN 'duplicate' END"
    )
    rejected = joined.withColumn("reason", reason).where("reason IS NOT NULL")
    reject_report = rejected.selectExpr(
        *staged.columns,
        "reason",
        "IF(reason = 'duplicate', kept_seq, NULL) AS kept_seq",
    )
    return ValidationResult(
        facts, write_and_read(reject_report, f"{output_dir}/rejected")
    )
