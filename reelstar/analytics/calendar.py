"""Rating activity over time. Inputs are ratings with a `full_date` column.

Window functions run over one row per day, week or month, so partition size is bounded by the date range
even for very active customers or movies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    lag,
    lead,
    least,
    lit,
    trunc,
    unix_date,
)

from reelstar.analytics.reports import (
    avg_rating,
    rating_totals,
    rating_total_aggregates,
)
from reelstar.functions.dates import calendar_columns
from reelstar.functions.ratios import percentage
from reelstar.operators.tables import union_all

HIERARCHY = ("year", "quarter", "month", "day")
LEVELS = ("all", *HIERARCHY)
ACTIVITY_WINDOWS = (1, 7, 30)


def rollup_by_calendar(ratings: DataFrame) -> DataFrame:
    """Roll up rating count, mean, and exact distinct customers and movies by day, month, quarter, year and overall.

    Each customer or movie is counted on its first active day in a period. This makes distinct counts additive,
    so only a small daily table is rolled up and the facts are not replicated for each level.
    """
    daily = union_all(
        [
            _count_first_appearances(ratings, "customer_id"),
            _count_first_appearances(ratings, "movie_id"),
        ]
    )
    exploded = daily.withColumns(calendar_columns("full_date")).withColumn(
        "depth", expr(f"explode(sequence(0, {len(HIERARCHY)}))")
    )
    period_cols = [
        expr(f"IF(depth > {i}, {unit}, NULL) AS {unit}")
        for i, unit in enumerate(HIERARCHY)
    ]
    totals = exploded.groupBy(
        get(lit(list(LEVELS)), "depth").alias("level"), *period_cols
    ).agg(
        expr("sum(total_ratings) FILTER (WHERE member = 'movie_id') AS total_ratings"),
        expr("sum(rating_sum) FILTER (WHERE member = 'movie_id') AS rating_sum"),
        expr(
            "sum(members) FILTER (WHERE member = 'customer_id' AND new_from <= depth) AS usuarios_activos"
        ),
        expr(
            "sum(members) FILTER (WHERE member = 'movie_id' AND new_from <= depth) AS peliculas_calificadas"
        ),
    )
    return totals.select(
        "level",
        *HIERARCHY,
        "total_ratings",
        avg_rating(),
        "usuarios_activos",
        "peliculas_calificadas",
    )


def weekly_activity(ratings: DataFrame) -> DataFrame:
    """Count ratings and active customers per ISO week, with the week-over-week change in ratings."""
    customer_weeks = rating_totals(
        ratings, [trunc("full_date", "week").alias("week_start"), "customer_id"]
    )
    weekly = customer_weeks.groupBy("week_start").agg(
        *rating_total_aggregates(), count("*").alias("usuarios_activos")
    )
    previous_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    return weekly.withColumn(
        "previous", F.sum("total_ratings").over(previous_week_window)
    ).select(
        "week_start",
        expr("smallint(extract(YEAROFWEEK FROM week_start)) AS iso_year"),
        expr("tinyint(weekofyear(week_start)) AS week_of_year"),
        "total_ratings",
        avg_rating(),
        "usuarios_activos",
        expr("total_ratings - coalesce(previous, 0) AS ratings_change"),
    )


def rolling_active_customers(
    ratings: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """For each day with ratings, return the exact distinct customer count over the last n days as `active_<n>d`.

    Each active day opens an interval that ends after n days or on the customer's next active day, whichever is
    first. Emitting +1 at each interval's start and -1 at its end turns the distinct count into a running sum.
    """
    customer_days = ratings.select("customer_id", "full_date").distinct()
    next_active_day = lead("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    gap = least(datediff(next_active_day, "full_date"), lit(max(windows)))
    intervals = (
        customer_days.withColumn("gap", gap)
        .groupBy("full_date", "gap")
        .agg(count("*").alias("customers"))
    )

    start_event = "struct(full_date AS day, customers AS change, true AS rated)"
    end_event = "struct(date_add(full_date, least(gap, length)) AS day, -customers AS change, false AS rated)"
    deltas = intervals.withColumn("length", explode(lit(list(windows))))
    deltas = deltas.selectExpr("length", f"inline(array({start_event}, {end_event}))")
    daily_deltas = deltas.groupBy(col("day").alias("full_date")).agg(
        F.max("rated").alias("rated"),
        *(expr(f"sum(IF(length = {n}, change, 0)) AS change_{n}") for n in windows),
    )
    cumulative_window = Window.orderBy("full_date")
    active_cols = {
        f"active_{n}d": F.sum(f"change_{n}").over(cumulative_window) for n in windows
    }
    return (
        daily_deltas.withColumns(active_cols)
        .where("rated")
        .select("full_date", *active_cols)
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first rating."""
    customer_months = ratings.select(
        "customer_id", trunc("full_date", "month").alias("month")
    ).distinct()
    with_cohort = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_since"
    )
    counts = with_cohort.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_customers")
    )
    # Every customer is active in their first month, so the maximum monthly count equals the cohort size.
    with_size = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention_pct", percentage("active_customers", "cohort_size")
    )


def _count_first_appearances(ratings: DataFrame, entity_key: str) -> DataFrame:
    """Aggregate entities and their ratings by day and `new_from`, the first `LEVELS` index at which they are new."""
    daily = rating_totals(ratings, [entity_key, "full_date"])
    daily = daily.withColumn(
        "previous",
        lag("full_date").over(Window.partitionBy(entity_key).orderBy("full_date")),
    )
    when_clauses = " ".join(
        f"WHEN {unit}(previous) != {unit}(full_date) THEN {LEVELS.index(unit)}"
        for unit in HIERARCHY
    )
    new_from = expr(f"CASE WHEN previous IS NULL THEN 0 {when_clauses} END AS new_from")
    counts = daily.groupBy("full_date", new_from).agg(
        *rating_total_aggregates(), count("*").alias("members")
    )
    return counts.withColumn("member", lit(entity_key))
