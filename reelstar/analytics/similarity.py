"""Movie and customer similarity, association rules and recommendations.

`votes` contains one `rating_value` per customer-movie pair. Highly active customers and popular movies
are never capped or excluded.
"""

import math
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from reelstar.operators.cooccurrence import (
    PairFilter,
    symmetrize_pairs,
    count_cooccurrences,
)
from reelstar.operators.grouping import aggregate_in_bounded_tasks
from reelstar.operators.joins import (
    expanding_join,
    lookup,
    lookup_pair_attributes,
    checkpoint_with_size,
)
from reelstar.operators.keys import split_duplicates
from reelstar.operators.ordering import add_row_numbers
from reelstar.operators.prefix_filter import PrefixFilter
from reelstar.operators.ranking import top_per_group
from reelstar.scratch import checkpoint, checkpoint_with_metrics, materialize

LIKED_CONDITION = "rating_value >= 4"

MIN_MATCHING_BANDS = 2
MAX_FALSE_NEGATIVE_RATE = 1 / 80
TARGET_BANDS = 64
MAX_BAND_WIDTH = 8
HOT_BUCKET_THRESHOLD = 256

# In-task prefilters use floats. This tolerance lets borderline pairs through to the exact check that follows.
_TOLERANCE_FACTOR = 1 + 1e-9

# All bands in one aggregation would be too wide for Spark's code generation.
_BANDS_PER_BATCH = 8


def similar_movies(votes: DataFrame, k: int = 10, min_customers: int = 10) -> DataFrame:
    """Find each movie's `k` most similar movies by positive Pearson correlation over their common customers."""
    pairs = count_cooccurrences(
        materialize(votes),
        "customer_id",
        "movie_id",
        min_customers,
        "rating_value",
        top=k,
    )
    moments = pairs.selectExpr(
        "member_a",
        "member_b",
        "shared AS common_customers",
        "double(shared) * products - double(sum_a) * sum_b AS covariation",
        "double(shared) * squares_a - double(sum_a) * sum_a AS variation_a",
        "double(shared) * squares_b - double(sum_b) * sum_b AS variation_b",
    )
    correlations = moments.selectExpr(
        "member_a",
        "member_b",
        "common_customers",
        "try_divide(covariation, sqrt(variation_a * variation_b)) AS correlation",
    )
    # Round to nine decimal places so floating-point noise does not break ties between equal correlations.
    positive_pairs = correlations.withColumn(
        "strength", F.round("correlation", 9)
    ).where("strength > 0")
    symmetric_pairs = symmetrize_pairs(positive_pairs, "movie_id", "similar_movie_id")
    order_by = [desc("strength"), desc("common_customers"), "similar_movie_id"]
    return top_per_group(symmetric_pairs, "movie_id", k, order_by).drop("strength")


def mine_association_rules(votes: DataFrame, min_support: int = 5) -> DataFrame:
    """Mine pairwise association rules between liked movies, keeping those with lift greater than 1."""
    likes = materialize(votes.where(LIKED_CONDITION).select("customer_id", "movie_id"))
    like_counts = checkpoint(likes.groupBy("movie_id").agg(F.count("*").alias("fans")))
    customer_count = likes.select("customer_id").distinct().count()
    lift_filter = PairFilter(
        like_counts,
        lambda support, likes_a, likes_b: _TOLERANCE_FACTOR * support * customer_count
        > likes_a * likes_b,
    )
    pairs = lookup_pair_attributes(
        count_cooccurrences(
            likes, "customer_id", "movie_id", min_support, screen=lift_filter
        ),
        "member",
        like_counts,
    )
    pairs = pairs.withColumn("customers", lit(customer_count))
    associated_pairs = pairs.where(
        "CAST(shared AS decimal(19)) * customers > CAST(fans_a AS decimal(19)) * fans_b"
    )
    rules = associated_pairs.selectExpr(
        "stack(2, member_a, member_b, fans_a, member_b, member_a, fans_b) AS (movie_id, other_movie_id, fans)",
        "shared AS support",
        "double(shared) * customers / (double(fans_a) * fans_b) AS lift",
    )
    return rules.selectExpr(
        "movie_id", "other_movie_id", "support", "support / fans AS confidence", "lift"
    )


def recommend_from_co_likes(
    votes: DataFrame,
    k: int = 5,
    neighbours: int = 10,
    min_weight: int = 2,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Recommend `k` unrated movies per customer from the nearest `neighbours` of the movies they like.

    A neighbour's weight is the number of customers who like both movies, and a candidate's score is the sum
    of its weights. If `customers` is given, only those customers get recommendations.
    """
    votes = materialize(votes)
    likes = votes.where(LIKED_CONDITION).selectExpr(
        "customer_id", "movie_id AS liked_id"
    )
    pairs = count_cooccurrences(
        likes, "customer_id", "liked_id", min_weight, top=neighbours
    )
    weights = symmetrize_pairs(pairs, "liked_id", "movie_id")
    nearest = top_per_group(
        weights, "liked_id", neighbours, [desc("shared"), "movie_id"]
    )
    neighbour_lists = nearest.groupBy("liked_id").agg(
        collect_list(struct("movie_id", "shared")).alias("near")
    )
    neighbour_lists = neighbour_lists.selectExpr(
        "liked_id AS movie_id", "near.movie_id AS offered", "near.shared AS weights"
    )
    if customers is not None:
        votes = materialize(lookup(votes, customers, ["customer_id"], "left_semi"))
    liked_only_exprs = [
        f"IF({LIKED_CONDITION}, {name}, NULL) AS {name}"
        for name in ("offered", "weights")
    ]
    candidates = lookup(votes, neighbour_lists, ["movie_id"], "left").selectExpr(
        "customer_id", "movie_id", *liked_only_exprs
    )

    def select_top_candidates(df: DataFrame) -> DataFrame:
        # Append the rated movie last so arrays_zip gives it a null weight, which marks it for exclusion.
        movie_ids = "concat(coalesce(offered, array()), array(movie_id))"
        movie_weights = expr(
            f"inline(arrays_zip({movie_ids}, coalesce(weights, array()))) AS (movie_id, weight)"
        )
        scores = df.select("customer_id", movie_weights).groupBy(
            "customer_id", "movie_id"
        )
        scores = scores.agg(
            F.sum("weight").alias("score"), bool_or(isnull("weight")).alias("rated")
        )
        return top_per_group(
            scores.where("NOT rated").drop("rated"),
            "customer_id",
            k,
            [desc("score"), "movie_id"],
        )

    return aggregate_in_bounded_tasks(
        candidates, "customer_id", select_top_candidates, votes, growth=neighbours + 1
    )


def recommend_most_liked(
    votes: DataFrame, customers: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend the `k` most-liked movies that each customer has not rated. `customers` must be distinct.

    A customer who has rated n movies only needs the top n + k of the ranking, so the cost stays linear.
    """
    scores = (
        votes.where(LIKED_CONDITION)
        .groupBy("movie_id")
        .agg(F.count("*").alias("score"))
    )
    ranking = add_row_numbers(scores, [], [desc("score"), "movie_id"], "rank")
    rated = materialize(
        lookup(
            votes.select("customer_id", "movie_id"),
            customers,
            ["customer_id"],
            "left_semi",
        )
    )
    rating_counts = customers.join(
        rated.groupBy("customer_id").count(), "customer_id", "left"
    )
    ranks = rating_counts.selectExpr(
        "customer_id", f"explode(sequence(1, coalesce(count, 0) + {k:d})) AS rank"
    )
    unrated = lookup(ranks, ranking, ["rank"]).join(
        rated.hint("merge"), ["customer_id", "movie_id"], "left_anti"
    )
    return top_per_group(unrated, "customer_id", k, ["rank"]).drop("rank")


def similar_customers(
    pairs: DataFrame, min_movies: int = 20, min_jaccard: float = 0.6
) -> DataFrame:
    """Find customers with similar movie sets by Jaccard index, given distinct `customer_id`, `movie_id` pairs.

    MinHash LSH generates candidates, whose overlap is then counted exactly. Reported values are exact, but the
    false negative rate is up to `MAX_FALSE_NEGATIVE_RATE` at `min_jaccard`, and lower above it. Customers with
    identical sets are deduplicated before the search and inherit their representative's results.
    """
    pairs = materialize(pairs)
    fingerprint = [
        expr(f"bit_xor(xxhash64({seed}, movie_id)) AS fingerprint_{seed}")
        for seed in range(2)
    ]
    customers = pairs.groupBy("customer_id").agg(
        F.count("*").alias("size"), *fingerprint
    )
    customers = checkpoint(customers.where(col("size") >= min_movies))
    representatives, duplicates = split_duplicates(
        customers, customers.columns[1:], ["customer_id"], ["customer_id", "size"]
    )

    movie_sets = materialize(
        lookup(
            pairs, representatives.select("customer_id"), ["customer_id"], "left_semi"
        )
    )
    overlaps = _expand_to_duplicates(
        _find_similar_pairs(movie_sets, representatives, min_jaccard), duplicates
    )
    return overlaps.selectExpr(
        "least(member_a, member_b) AS customer_a",
        "greatest(member_a, member_b) AS customer_b",
        "common_movies",
        "common_movies / (size_a + size_b - common_movies) AS jaccard",
    )


def minhash_bands(min_jaccard: float) -> tuple[int, int]:
    """Return the band count and width that stay within `MAX_FALSE_NEGATIVE_RATE` for pairs at `min_jaccard`.

    Wider bands produce fewer false positives, so this picks the largest width for which `TARGET_BANDS` suffice.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(f"Expected a Jaccard index in (0, 1], got {min_jaccard}")

    def false_negative_rate(bands: int, match_prob: float) -> float:
        match_counts = range(MIN_MATCHING_BANDS)
        return sum(
            math.comb(bands, n) * match_prob**n * (1 - match_prob) ** (bands - n)
            for n in match_counts
        )

    for width in range(MAX_BAND_WIDTH, 0, -1):
        if (
            false_negative_rate(TARGET_BANDS, min_jaccard**width)
            <= MAX_FALSE_NEGATIVE_RATE
        ):
            break
    band_counts = count(_BANDS_PER_BATCH, _BANDS_PER_BATCH)
    return (
        next(
            bands
            for bands in band_counts
            if false_negative_rate(bands, min_jaccard**width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        width,
    )


def _find_similar_pairs(
    movie_sets: DataFrame, sizes: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the candidate pairs that meet `min_jaccard`, with both set sizes and their `common_movies` count."""
    threshold = f"{min_jaccard:.10f}BD"
    bands, width = minhash_bands(min_jaccard)
    # A signature is much larger than a rating, so co-locate each customer's ratings before computing it.
    buckets = materialize(
        aggregate_in_bounded_tasks(
            movie_sets,
            "customer_id",
            lambda df: _minhash_buckets(df, bands, width),
            movie_sets,
        )
    )
    smaller_first = lookup_pair_attributes(
        _generate_candidate_pairs(buckets, movie_sets, sizes, min_jaccard),
        "member",
        sizes,
    ).selectExpr(
        "IF(size_a <= size_b, member_a, member_b) AS member_a",
        "IF(size_a <= size_b, member_b, member_a) AS member_b",
        "least(size_a, size_b) AS size_a",
        "greatest(size_a, size_b) AS size_b",
    )
    candidates = materialize(smaller_first.where(f"size_a >= {threshold} * size_b"))
    probes = expanding_join(
        candidates,
        movie_sets.withColumnRenamed("customer_id", "member_a"),
        "member_a",
        F.sum("size_a"),
    )
    # Force a sort-merge join: the sets compress so well that Spark would otherwise broadcast millions of rows.
    movie_sets_b = movie_sets.withColumnRenamed("customer_id", "member_b").hint("merge")
    matches = probes.join(movie_sets_b, ["member_b", "movie_id"], "left_semi")
    overlaps = matches.groupBy(*candidates.columns).agg(
        F.count("*").alias("common_movies")
    )
    return overlaps.where(
        f"common_movies >= {threshold} * (size_a + size_b - common_movies)"
    )


def _generate_candidate_pairs(
    buckets: DataFrame, movie_sets: DataFrame, sizes: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate distinct candidate customer pairs, including every similar pair that shares enough buckets.

    Dissimilar customers who rated the same popular movies create hot buckets. When it is cheaper, all hot buckets
    are skipped and their customers are paired by prefix filtering on their rarest movies, which has no false negatives.
    """
    size_filter = PairFilter(
        sizes,
        lambda _, a, b: _TOLERANCE_FACTOR * np.minimum(a, b)
        >= min_jaccard * np.maximum(a, b),
    )

    def find_lsh_pairs(df: DataFrame) -> DataFrame:
        return count_cooccurrences(
            df, "bucket", "customer_id", MIN_MATCHING_BANDS, screen=size_filter
        ).drop("shared")

    hot_buckets = (
        buckets.groupBy("bucket").count().where(col("count") > HOT_BUCKET_THRESHOLD)
    )
    hot_buckets, metrics = checkpoint_with_metrics(
        hot_buckets, meetings=F.sum(F.pow("count", 2) / 2)
    )
    if not metrics["meetings"]:
        return find_lsh_pairs(buckets)
    hot_bucket_customers = (
        lookup(buckets, hot_buckets, ["bucket"], "left_semi")
        .select("customer_id")
        .distinct()
    )
    histories = lookup(
        movie_sets, hot_bucket_customers.join(sizes, "customer_id"), ["customer_id"]
    )
    prefix_filter = PrefixFilter(
        histories.selectExpr("customer_id AS member", "movie_id AS element", "size"),
        min_jaccard,
    )
    if prefix_filter.meetings >= metrics["meetings"]:
        return find_lsh_pairs(buckets)
    candidates = find_lsh_pairs(
        materialize(lookup(buckets, hot_buckets, ["bucket"], "left_anti"))
    ).union(prefix_filter.candidates())
    canonical_pair = (
        "least(member_a, member_b) AS member_a",
        "greatest(member_a, member_b) AS member_b",
    )
    return candidates.selectExpr(*canonical_pair).distinct()


def _expand_to_duplicates(overlaps: DataFrame, copies: DataFrame) -> DataFrame:
    """Propagate each representative's overlaps to its duplicates, and add the pairs within each duplicate group."""
    groups = copies.selectExpr(
        "kept_customer_id", "explode(array(customer_id, kept_customer_id))"
    ).distinct()
    groups, size_bytes = checkpoint_with_size(groups)
    self_pairs = copies.selectExpr(
        *(f"kept_customer_id AS member_{side}" for side in "ab"),
        *(f"size AS {name}" for name in ("size_a", "size_b", "common_movies")),
    )
    pairs = overlaps.unionByName(self_pairs.distinct()).withColumn(
        "one_family", expr("member_a = member_b")
    )
    for member_col in ("member_a", "member_b"):
        # Repartition first so the expansion of a large duplicate group is distributed across many tasks.
        repartitioned = pairs.repartition(
            pairs.sparkSession.sparkContext.defaultParallelism, "member_a", "member_b"
        )
        joined = lookup(
            repartitioned,
            groups.toDF(member_col, "copy"),
            [member_col],
            "left",
            size_bytes,
        )
        pairs = joined.withColumn(member_col, coalesce("copy", member_col)).drop("copy")
    return pairs.where("NOT one_family OR member_a < member_b")


def _minhash_buckets(movie_sets: DataFrame, bands: int, width: int) -> DataFrame:
    """Compute one LSH `bucket` per customer and band. Customers share it if all the band's MinHash values match."""

    def build_bucket_expr(band: int) -> str:
        seeds = range(band * width, (band + 1) * width)
        return (
            f"xxhash64({', '.join(f'min(xxhash64(token ^ {seed}))' for seed in seeds)})"
        )

    batches = movie_sets.withColumn(
        "batch", expr(f"explode(sequence(1, {bands // _BANDS_PER_BATCH}))")
    )
    tokens = batches.withColumn("token", xxhash64("batch", "movie_id")).groupBy(
        "customer_id", "batch"
    )
    buckets = tokens.agg(
        expr(
            f"array({', '.join(map(build_bucket_expr, range(_BANDS_PER_BATCH)))}) AS buckets"
        )
    )
    return buckets.select("customer_id", explode("buckets").alias("bucket"))
