"""Ratings partitioned by customer into cached blocks, for fitting the factor model without broadcasts.

The cached ratings are never reshuffled. Each ALS iteration shuffles a movie's weights once to every block that
has ratings for it. The block solves for its customers and emits partial sums of that movie's normal equations, so
even the most popular movie is aggregated map-side. The exception is a hot customer (`is_giant`), who has too many
ratings for one block. Their ratings are spread over all blocks and they are solved from partial sums, like a movie.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from reelstar.models import block_kernels as kernels
from reelstar.models.block_kernels import RidgeParams
from reelstar.operators.joins import HOT_KEY_SAMPLE, SHARD_ROWS
from reelstar.scratch import checkpoint, materialize_with_metrics

# Larger blocks need fewer replicas of each movie's weights. A cached rating takes about twelve bytes.
BLOCK_VOTES = 16_000_000
GIANT_VOTES = 1_000_000

# Approximate limit on the partial sums (one per movie and block) that a single solver task merges.
SOLVER_SHARES = 500_000

_MEMBERS_SCHEMA = "block int, solver int, ids array<bigint>, counts array<int>"
_PARTIAL_STATS_SCHEMA = f"{_MEMBERS_SCHEMA}, sums array<double>, points array<double>"
_Kernel = Callable[[pa.Table, pa.Table, RidgeParams], pa.Table]


class RatingBlocks:
    """Context manager that caches block-partitioned ratings, shared by `concurrent_fits` model fits.

    The input has one `rating_value` per `customer_id` and `movie_id`. The `movies` attribute lists each `movie_id`
    and the `blocks` holding its ratings. The methods expect that DataFrame with one extra column per weight.
    """

    def __init__(self, votes: DataFrame, concurrent_fits: int = 1):
        rating_type = (
            "tinyint" if ("rating_value", "tinyint") in votes.dtypes else "double"
        )
        self.votes, metrics = materialize_with_metrics(
            votes.selectExpr(
                "bigint(customer_id)",
                "bigint(movie_id)",
                f"{rating_type}(rating_value)",
            ),
            votes=count("*"),
            movies=approx_count_distinct("movie_id"),
        )
        # Concurrent fits share the cores, so fewer blocks are needed to saturate the cluster.
        cores_per_fit = math.ceil(
            votes.sparkSession.sparkContext.defaultParallelism / concurrent_fits
        )
        parallelism = min(cores_per_fit, math.ceil(metrics["votes"] / SHARD_ROWS))
        self._blocks = max(1, parallelism, math.ceil(metrics["votes"] / BLOCK_VOTES))
        max_partials = min(metrics["votes"], metrics["movies"] * self._blocks)
        self._solvers = num_solvers = max(
            self._blocks, math.ceil(max_partials / SOLVER_SHARES)
        )
        self._giants = self._find_giants()

        def build_layout(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return kernels.build_block_layout(key[0].as_py(), batches, num_solvers)

        schema = f"{_MEMBERS_SCHEMA}, partners array<int>, ratings array<{rating_type}>"
        layout = (
            self._in_parcels(self._deal(self.votes.dropna()))
            .groupBy("block")
            .applyInArrow(build_layout, schema)
        )
        layout = layout.repartitionById(self._blocks, "block").sortWithinPartitions(
            "block"
        )
        self._sheets = layout.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        # This also populates the cache; only then do later query plans see its partitioning.
        movie_blocks = self._sheets.where("solver IS NOT NULL").selectExpr(
            "explode(ids) AS movie_id", "block"
        )
        per_movie = movie_blocks.repartition(num_solvers, "movie_id").groupBy(
            "movie_id"
        )
        self.movies = checkpoint(per_movie.agg(collect_set("block").alias("blocks")))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._sheets.unpersist()

    def customers(self, movies: DataFrame, params: RidgeParams) -> DataFrame:
        """Solve for each customer's weights, holding the movie weights fixed."""
        weights = self._with_giants(movies, params)
        regular = self._per_block(
            kernels.solve_customers,
            weights,
            params,
            f"id bigint, {_weights_schema(params)}",
        )
        return regular.union(
            weights.where("is_giant").select(regular.columns)
        ).withColumnRenamed("id", "customer_id")

    def sweep(self, movies: DataFrame, params: RidgeParams) -> DataFrame:
        """Run one ALS iteration, solving for customers and then movies, and return `movies` with updated weights."""
        weights = self._with_giants(movies, params)
        return self._solve(kernels.movie_shares, weights, params).withColumnRenamed(
            "id", "movie_id"
        )

    def _deal(self, votes: DataFrame) -> DataFrame:
        key = when(
            col("customer_id").isin(list(self._giants)), col("movie_id")
        ).otherwise(col("customer_id"))
        return votes.select(
            pmod(xxhash64(key), self._blocks).cast("int").alias("block"), "*"
        )

    def _find_giants(self) -> dict[int, int]:
        """Map each hot customer to a solver. They are detected by sampling, which affects only the partitioning."""
        counts = (
            self.votes.select("customer_id")
            .dropna()
            .sample(HOT_KEY_SAMPLE, seed=0)
            .groupBy("customer_id")
            .count()
        )
        hot_customers = counts.where(
            col("count") > GIANT_VOTES * HOT_KEY_SAMPLE
        ).collect()
        return {
            row.customer_id: i % self._solvers for i, row in enumerate(hot_customers)
        }

    def _with_giants(self, movies: DataFrame, params: RidgeParams) -> DataFrame:
        """Return the weights a block cannot compute locally: those of movies and of hot customers fitted to them."""
        weights = movies.withColumnRenamed("movie_id", "id").withColumn(
            "is_giant", lit(False)
        )
        if not self._giants:
            return weights
        hot_weights = checkpoint(
            self._solve(
                partial(kernels.giant_shares, giants=self._giants), weights, params
            )
        )
        return weights.unionByName(hot_weights.withColumn("is_giant", lit(True)))

    def _solve(
        self, kernel: _Kernel, weights: DataFrame, params: RidgeParams
    ) -> DataFrame:
        partials = self._per_block(
            kernel, weights, params, _PARTIAL_STATS_SCHEMA
        ).repartitionById(self._solvers, "solver")
        schema = f"id bigint, blocks array<int>, {_weights_schema(params)}"
        return partials.groupBy("solver").applyInArrow(
            lambda table: kernels.solve_partial_equations(table, params), schema
        )

    def _per_block(
        self, kernel: _Kernel, weights: DataFrame, params: RidgeParams, schema: str
    ) -> DataFrame:
        replicas = weights.select(
            explode("blocks").alias("block"), "id", "is_giant", *params.penalties
        )
        cogrouped = self._sheets.groupBy("block").cogroup(
            self._in_parcels(replicas).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda layout, block_weights: kernel(layout, block_weights, params), schema
        )

    def _in_parcels(self, df: DataFrame) -> DataFrame:
        """Pack rows into arrays, which use far less memory than individual rows, and repartition by `block`."""
        schema = ", ".join(
            ["block int", *(f"{name} array<{dtype}>" for name, dtype in df.dtypes[1:])]
        )
        return df.mapInArrow(kernels.parcels, schema).repartitionById(
            self._blocks, "block"
        )


def _weights_schema(params: RidgeParams) -> str:
    return ", ".join(f"{name} double" for name in params.penalties)
