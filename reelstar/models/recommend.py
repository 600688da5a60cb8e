"""Exact top-k recommendations from the factor model, without scoring every customer against every movie.

A score is a dot product, so it is bounded by the product of the two vectors' L2 norms. Movies are sorted by
descending norm and split into blocks (the `shelf` column). Every customer is scored against the first block, and
then only against blocks whose largest norm could still beat their k-th best score. The approach follows
Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    log2,
    pmod,
    struct,
    xxhash64,
)

from reelstar.models.factors import FactorModel, clip_to_rating_scale
from reelstar.models.kernels import top_k_unseen_movies
from reelstar.operators.joins import lookup, choose_partition_count
from reelstar.operators.ordering import add_row_numbers
from reelstar.operators.ranking import top_per_group
from reelstar.scratch import checkpoint, materialize, materialize_with_metrics

SHELF_MOVIES = 1024
BUCKET_CUSTOMERS = 8192

# Blocks after the first are grouped. A customer is shuffled once per group, however many of its blocks they need.
BLOCKS_PER_GROUP = 64

# Norm bounds are stored per bucket of blocks. Buckets grow geometrically, so any catalogue has fewer than 256.
BUCKETS_PER_DOUBLING = 8

# Movie vectors start with the bias divided by this constant, and customer vectors with the constant itself. Any
# value gives the same scores; one near the norm of a typical customer vector gives the tightest bounds.
BIAS_SCALE = 0.3


def recommend(
    model: FactorModel,
    customers: DataFrame,
    movies: DataFrame,
    rated: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the `k` highest-scoring `movies` for each customer, excluding the pairs in `rated`.

    `customers` must be distinct. Customers and movies unknown to the model get zero weights.
    """
    customer_vecs, metrics = materialize_with_metrics(
        _build_customer_vectors(model, customers), customers=count("*")
    )
    blocks = checkpoint(_build_movie_blocks(model, movies))
    seen = lookup(
        rated.select("customer_id", "movie_id"),
        blocks.select("movie_id", "shelf"),
        ["movie_id"],
    )

    queries = customer_vecs.selectExpr(
        "customer_id",
        "vector",
        "double(NULL) AS bar",
        "0 AS first_shelf",
        "0 AS last_shelf",
    )
    first_pass = materialize(
        _search_movie_blocks(queries, seen.where("shelf = 0"), blocks, k)
    )
    thresholds = first_pass.groupBy("customer_id").agg(
        expr(f"IF(count(*) = {k:d}, min(score), NULL) AS bar")
    )
    bounds = blocks.where("shelf > 0").groupBy(
        floor(BUCKETS_PER_DOUBLING * log2("shelf"))
    )
    bounds = bounds.agg(
        struct(F.max("length").alias("reach"), F.max("shelf").alias("last")).alias(
            "rack"
        )
    )
    with_bounds = customer_vecs.join(thresholds, "customer_id", "left")
    with_bounds = with_bounds.withColumn(
        "racks", bounds.agg(collect_list("rack")).scalar()
    )
    last_block = expr(
        "array_max(filter(racks, rack -> bar IS NULL OR rack.reach * length >= bar - 1e-9).last)"
    )
    pending = with_bounds.withColumn("last_shelf", last_block).where("last_shelf > 0")
    pending = pending.withColumn(
        "first_shelf", expr(f"explode(sequence(1, last_shelf, {BLOCKS_PER_GROUP}))")
    )
    pending = pending.withColumn(
        "last_shelf", expr(f"least(last_shelf, first_shelf + {BLOCKS_PER_GROUP - 1})")
    )
    second_pass = _search_movie_blocks(
        pending.select(queries.columns), seen.where("shelf > 0"), blocks, k
    )

    top_k = top_per_group(
        first_pass.unionByName(second_pass),
        "customer_id",
        k,
        [desc("score"), "movie_id"],
    )
    score = col("score") + col("bias") + model.mean
    return top_k.join(customer_vecs, "customer_id").select(
        "customer_id",
        "place",
        "movie_id",
        score.alias("score"),
        clip_to_rating_scale(score).alias("predicted_rating"),
    )


def _build_customer_vectors(model: FactorModel, customers: DataFrame) -> DataFrame:
    weights = (
        customers.select("customer_id")
        .join(model.customers, "customer_id", "left")
        .fillna(0.0)
    )
    elements = [f"{BIAS_SCALE}D", *model.factors]
    return weights.selectExpr(
        "customer_id",
        "bias",
        f"array({', '.join(elements)}) AS vector",
        _l2_norm_sql(elements),
    )


def _build_movie_blocks(model: FactorModel, movies: DataFrame) -> DataFrame:
    weights = (
        movies.select("movie_id").join(model.movies, "movie_id", "left").fillna(0.0)
    )
    vector = f"array(bias / {BIAS_SCALE}D, {', '.join(model.factors)}) AS vector"
    # A negative bias only lowers scores, so it can be left out of the upper bound.
    norm = _l2_norm_sql([f"greatest(bias, 0) / {BIAS_SCALE}D", *model.factors])
    ranked = add_row_numbers(
        weights.selectExpr("movie_id", vector, norm),
        [],
        [desc("length"), "movie_id"],
        "rank",
    )
    return ranked.withColumn("shelf", expr(f"int((rank - 1) div {SHELF_MOVIES})")).drop(
        "rank"
    )


def _l2_norm_sql(elements: list[str]) -> str:
    return (
        f"sqrt({' + '.join(f'power({element}, 2)' for element in elements)}) AS length"
    )


def _search_movie_blocks(
    visits: DataFrame, seen: DataFrame, blocks: DataFrame, k: int
) -> DataFrame:
    """For each customer and block range in `visits`, return the top `k` unseen movies that score at least `bar`."""
    range_cols = ["first_shelf", "last_shelf"]
    group_start = expr(
        f"IF(shelf = 0, 0, shelf - (shelf - 1) % {BLOCKS_PER_GROUP}) AS first_shelf"
    )
    seen_lists = seen.groupBy("customer_id", group_start).agg(
        collect_list("movie_id").alias("seen")
    )
    visits, metrics = materialize_with_metrics(visits, visits=count("*"))
    ranges = checkpoint(
        visits.groupBy(*range_cols).agg(
            ceil(count("*") / BUCKET_CUSTOMERS).alias("buckets")
        )
    )
    visits = lookup(visits, ranges, range_cols).withColumn(
        "bucket", pmod(xxhash64("customer_id"), "buckets")
    )
    visits = visits.drop("buckets").join(
        seen_lists, ["customer_id", "first_shelf"], "left"
    )
    routing = ranges.selectExpr(
        "last_shelf AS for_run",
        "buckets",
        "explode(sequence(first_shelf, last_shelf)) AS shelf",
    )
    routing = routing.selectExpr(
        "for_run", "shelf", "explode(sequence(0, buckets - 1)) AS for_bucket"
    )
    replicas = (
        blocks.select("shelf", "movie_id", "vector")
        .join(routing, "shelf")
        .drop("shelf")
    )

    def score_bucket(customers: pa.Table, movies: pa.Table) -> pa.Table:
        return top_k_unseen_movies(customers, movies, k)

    num_partitions = choose_partition_count(blocks.sparkSession, k * metrics["visits"])
    buckets = visits.repartition(num_partitions, "last_shelf", "bucket").groupBy(
        "last_shelf", "bucket"
    )
    cogrouped = buckets.cogroup(
        replicas.repartition(num_partitions, "for_run", "for_bucket").groupBy(
            "for_run", "for_bucket"
        )
    )
    return cogrouped.applyInArrow(
        score_bucket, "customer_id bigint, movie_id bigint, score double"
    )
