"""Streaming aggregations of rating activity. All valid rows are counted, including duplicates.

These jobs do not set a watermark, because ratings can arrive years late and Spark would drop them.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, datediff, desc, lit

from reelstar.analytics.reports import (
    DEFAULT_TOP_K,
    avg_rating,
    rating_totals,
    rating_total_aggregates,
)
from reelstar.functions.ratios import mean
from reelstar.operators.joins import lookup, prune_by_incoming_keys
from reelstar.operators.ranking import top, top_per_group
from reelstar.plans.staging import get_valid_rows
from reelstar.scratch import checkpoint, checkpoint_with_count, materialize
from reelstar.streaming.changelog import append, merge, read_current, read_rows_by_keys
from reelstar.streaming.runner import StreamJob
from reelstar.warehouse.versions import Draft

DAILY_ACTIVITY = "daily_activity"
LATE_RATINGS = "late_ratings"
MOVIE_TOTALS = "movie_totals"
CHART_RESERVE = "chart_reserve"
TOP_MOVIES = "top_movies"
WEEKLY_COUNTS = "weekly_counts"
TRENDING_MOVIES = "trending_movies"
SPELLS = "spells"

RESERVE_PER_PLACE = 100


def daily_activity_job(staged: DataFrame, open_days: int = 30) -> StreamJob:
    """Maintain `daily_activity`. Rows delivered more than `open_days` after their rating date go to `late_ratings`.

    Lateness is computed from each row's own dates, so it does not depend on micro-batch boundaries.
    """
    measures = {
        "on_time_ratings": "IF(is_late, 0, 1)",
        "late_ratings": "IF(is_late, 1, 0)",
        "on_time_sum": "IF(is_late, 0, rating_value)",
    }

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        ratings = get_valid_rows(batch).withColumn(
            "is_late", datediff("delivered_on", "full_date") > open_days
        )
        append(draft, LATE_RATINGS, ratings.where("is_late").select(*batch.columns))

        partials = ratings.selectExpr(
            "full_date", *(f"{expr} AS {name}" for name, expr in measures.items())
        )
        if DAILY_ACTIVITY in draft:
            partials = partials.unionByName(
                draft.read(DAILY_ACTIVITY).drop("avg_rating")
            )
        daily_totals = partials.groupBy("full_date").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        draft.replace(
            DAILY_ACTIVITY,
            daily_totals.withColumn(
                "avg_rating", mean("on_time_sum", "on_time_ratings")
            ),
        )

    return StreamJob(staged, process_batch)


def top_movies_job(
    staged: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K, min_ratings: int = 20
) -> StreamJob:
    """Maintain the top-k ranking `top_movies` from the changelog table `movie_totals`.

    An average can decrease, so the top k are selected from a larger candidate buffer, which holds every movie
    ranked at or above its last entry. Each batch considers only the buffer and the movies it updates. The buffer
    is rebuilt from a full scan of the totals only when so many movies drop out that fewer than k remain.
    """
    capacity = RESERVE_PER_PLACE * k

    def score(movie_totals: DataFrame) -> DataFrame:
        eligible = movie_totals.where(col("total_ratings") >= min_ratings)
        sort_key = F.expr("struct(avg_rating, total_ratings, ~movie_id AS seniority)")
        return eligible.select(
            *movies.columns, "total_ratings", avg_rating()
        ).withColumn("standing", sort_key)

    def take_top(candidates: DataFrame) -> tuple[DataFrame, int]:
        return checkpoint_with_count(
            candidates.orderBy(desc("standing")).limit(capacity)
        )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        incoming = rating_totals(get_valid_rows(batch), ["movie_id"])
        updated = merge(
            draft,
            MOVIE_TOTALS,
            incoming,
            ["movie_id"],
            _sum_totals_by_movie,
            "movie_id",
        )
        candidates = score(lookup(movies, updated, ["movie_id"]))
        is_complete = True
        if CHART_RESERVE in draft:
            prev_buffer = draft.read(CHART_RESERVE)
            is_complete = prev_buffer.where("NOT holds_all").isEmpty()
            candidates = candidates.unionByName(
                prev_buffer.drop("holds_all").join(updated, "movie_id", "left_anti")
            )
            if not is_complete:
                candidates = candidates.where(
                    col("standing") >= prev_buffer.agg(F.min("standing")).scalar()
                )
        buffer, size = take_top(candidates)
        if size < k and not is_complete:
            (buffer, size), is_complete = (
                take_top(
                    score(read_current(draft, MOVIE_TOTALS).join(movies, "movie_id"))
                ),
                True,
            )
        draft.replace(
            CHART_RESERVE,
            buffer.withColumn("holds_all", lit(is_complete and size < capacity)),
        )
        draft.replace(TOP_MOVIES, top(buffer, k, [desc("standing")]).drop("standing"))

    return StreamJob(staged, process_batch)


def trending_movies_job(staged: DataFrame, k: int = 5, weeks: int = 4) -> StreamJob:
    """Maintain `trending_movies`: the k most-rated movies per sliding window of `weeks` weeks, starting on Mondays.

    The changelog table `weekly_counts` stores one count per movie and week, from which each batch aggregates the
    windows it affects. Counts only increase, so a window's new top k come from its previous top k or the batch.
    A top-k movie must have at least 1/`weeks` of the k-th count in some week of the window; all others are pruned.
    """
    # Weeks are keyed by their Monday's epoch day. `F.window` bounds are timestamps, which shift with the time zone.
    key, span = ["week", "movie_id"], 7 * (weeks - 1)
    window_starts = F.expr(f"explode(sequence(week - {span:d}, week, 7))")

    def sum_counts(counts: DataFrame, period_col: str = "week") -> DataFrame:
        return counts.groupBy(period_col, "movie_id").agg(
            F.sum("total_ratings").alias("total_ratings")
        )

    def select_top_k(counts: DataFrame, period_col: str = "window_start") -> DataFrame:
        return top_per_group(counts, period_col, k, [desc("total_ratings"), "movie_id"])

    def rerank(weekly_counts: DataFrame, ranking: DataFrame | None) -> DataFrame:
        # Some windows have only partial counts. This is safe, as an undercount cannot displace a true top-k movie.
        counts = sum_counts(
            weekly_counts.withColumn("first_week", window_starts), "first_week"
        )
        counts = counts.selectExpr(
            "date_from_unix_date(first_week) AS window_start",
            "movie_id",
            "total_ratings",
        )
        if ranking is not None:
            grouped = counts.unionByName(ranking.drop("place")).groupBy(
                "window_start", "movie_id"
            )
            counts = grouped.agg(F.max("total_ratings").alias("total_ratings"))
        return select_top_k(counts)

    def compute_cutoffs(updated_weeks: DataFrame, ranking: DataFrame) -> DataFrame:
        kth = ranking.where(col("place") == k).selectExpr(
            "unix_date(window_start) AS first_week", "total_ratings"
        )
        windows = (
            updated_weeks.select(window_starts.alias("first_week"))
            .distinct()
            .join(kth, "first_week", "left")
        )
        window_weeks = windows.withColumn(
            "week", F.expr(f"explode(sequence(first_week, first_week + {span:d}, 7))")
        )
        return checkpoint(
            window_weeks.groupBy("week").agg(
                F.expr("min(coalesce(total_ratings, 0)) AS bar")
            )
        )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        week_sql = "unix_date(trunc(full_date, 'week')) AS week"
        incoming = get_valid_rows(batch).selectExpr(
            week_sql, "movie_id", "1L AS total_ratings"
        )
        updated = merge(draft, WEEKLY_COUNTS, incoming, key, sum_counts, "week")
        weekly_top_k = checkpoint(select_top_k(updated, "week"))
        ranking = checkpoint(
            rerank(
                weekly_top_k,
                draft.read(TRENDING_MOVIES) if TRENDING_MOVIES in draft else None,
            )
        )
        cutoffs = compute_cutoffs(weekly_top_k, ranking)
        # There is only one cutoff per week, so the table is small enough to broadcast.
        stored = prune_by_incoming_keys(
            draft.read(WEEKLY_COUNTS), cutoffs, "week"
        ).join(broadcast(cutoffs), "week")
        eligible = stored.where(col("total_ratings") * weeks >= col("bar"))
        candidates = lookup(
            eligible, updated.select("movie_id").distinct(), ["movie_id"], "left_semi"
        )
        lookup_keys = candidates.selectExpr(
            f"explode(sequence(week - {span:d}, week + {span:d}, 7)) AS week",
            "movie_id",
        )
        candidate_counts = read_rows_by_keys(
            draft, WEEKLY_COUNTS, materialize(lookup_keys.distinct()), "week"
        )
        draft.replace(TRENDING_MOVIES, rerank(candidate_counts, ranking))

    return StreamJob(staged, process_batch)


def customer_spells_job(staged: DataFrame, quiet_days: int = 30) -> StreamJob:
    """Maintain the changelog table `spells`: customer activity sessions with no gap longer than `quiet_days`.

    Each new rating is a one-day session, which may extend an existing session or merge two of them.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        daily = (
            get_valid_rows(batch)
            .groupBy("customer_id", "full_date")
            .agg(count("*").alias("total_ratings"))
        )
        sessions = daily.selectExpr(
            "customer_id",
            "full_date AS first_date",
            "full_date AS last_date",
            "total_ratings",
        )
        merge(
            draft,
            SPELLS,
            sessions,
            ["customer_id"],
            partial(join_spells, quiet_days=quiet_days),
            "customer_id",
        )

    return StreamJob(staged, process_batch)


def join_spells(spells: DataFrame, quiet_days: int) -> DataFrame:
    """Merge each customer's activity sessions (`spells`) that overlap or are at most `quiet_days` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_date", "last_date")
    max_prev_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spells.withColumn(
        "opens", datediff("first_date", max_prev_end) > quiet_days
    )
    sessionized = flagged.withColumn("spell", count_if("opens").over(window))
    merged = sessionized.groupBy("customer_id", "spell").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total_ratings").alias("total_ratings"),
    )
    return merged.drop("spell")


def _sum_totals_by_movie(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(*rating_total_aggregates())
