"""Matrix factorization: rating = global mean + customer bias + movie bias + customer factors . movie factors.

The model is fitted by alternating least squares (ALS). MLlib's ALS has no biases, needs 32-bit ids and keeps all
ratings of a movie in one task. Here the normal equations of each customer and movie are plain sums, so even the
most popular movie is aggregated map-side. During training, weights are only shuffled, never broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct

from reelstar.models.block_kernels import RidgeParams
from reelstar.models.effects import overall_mean
from reelstar.models.evaluation import Split, rmse
from reelstar.models.vote_blocks import RatingBlocks
from reelstar.operators.joins import Salting, lookup
from reelstar.operators.tables import create_literal_df
from reelstar.parallel import MAX_CONCURRENT_JOBS, map_concurrently
from reelstar.schema import MAX_RATING, MIN_RATING
from reelstar.scratch import checkpoint

INIT_SCALE = 0.5


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: `rank` latent factors per customer and movie, with ridge penalties on factors and bias.

    The factor penalty grows by `penalty_per_vote` for each rating. Without that, customers and movies with many
    ratings overfit each other's noise in the first iterations, and on large sparse data training stalls at a
    higher error than a bias-only model.
    """

    rank: int = 4
    penalty: float = 4.0
    penalty_per_vote: float = 0.05
    bias_penalty: float = 3.0
    sweeps: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.rank, self.sweeps) < 1
            or min(self.penalty, self.bias_penalty) <= 0
            or self.penalty_per_vote < 0
        ):
            raise ValueError(f"Rank, sweeps and penalties must be positive: {self}")


DEFAULT_GRID = tuple(
    FactorSettings(rank, penalty) for rank in (2, 4) for penalty in (4.0, 12.0)
)


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. `customers` and `movies` each have an id, a `bias` and the columns `factor_1` to `factor_n`."""

    mean: float
    customers: DataFrame
    movies: DataFrame

    @property
    def factors(self) -> list[str]:
        return self.movies.columns[2:]

    def predict(self, pairs: DataFrame, broadcast: bool = True) -> DataFrame:
        """Add a `predicted_rating` clipped to the rating scale. Unknown customers and movies get zero weights.

        If `broadcast` is false, even small weight tables are shuffled, and `pairs` should be materialized.
        """
        df = pairs
        for weights_df, alias in ((self.customers, "taste"), (self.movies, "traits")):
            key, *weight_cols = weights_df.columns
            table = weights_df.select(key, struct(*weight_cols).alias(alias))
            df = (
                lookup(df, table, [key], "left")
                if broadcast
                else Salting(pairs, [key]).join(df, table, "left")
            )
        dot_sql = " + ".join(
            f"taste.{factor} * traits.{factor}" for factor in self.factors
        )
        score = (
            expr(
                f"coalesce(taste.bias, 0) + coalesce(traits.bias, 0) + coalesce({dot_sql}, 0)"
            )
            + self.mean
        )
        return df.select(
            *pairs.columns, clip_to_rating_scale(score).alias("predicted_rating")
        )

    def save(self, path: str) -> None:
        mean_df = create_literal_df(
            self.movies.sparkSession, [(self.mean,)], "mean double"
        )
        for name, df in {
            "customers": self.customers,
            "movies": self.movies,
            "mean": mean_df,
        }.items():
            df.write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        mean_df, customers, movies = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("mean", "customers", "movies")
        )
        return cls(mean_df.first()[0], customers, movies)


def clip_to_rating_scale(score: Column) -> Column:
    """Clip a score to the valid rating range."""
    return least(greatest(score, lit(MIN_RATING)), lit(MAX_RATING))


def fit(ratings: DataFrame, settings: FactorSettings = FactorSettings()) -> FactorModel:
    """Fit a model to `ratings`, which has one `rating_value` per customer and movie."""
    with RatingBlocks(ratings) as blocks:
        return _fit_factor_model(blocks, overall_mean(blocks.votes), settings)


def tune_hyperparameters(
    split: Split, path: str, grid: Sequence[FactorSettings] = DEFAULT_GRID
) -> DataFrame:
    """Run a grid search on the training ratings and save the model with the lowest holdout RMSE to `path`.

    Returns one row per grid point. Models are fitted concurrently on one cached copy of the ratings. Weights are
    not broadcast, since the broadcasts of all models would accumulate in memory.
    """
    spark = split.training.sparkSession
    with RatingBlocks(split.training, min(len(grid), MAX_CONCURRENT_JOBS)) as blocks:
        mean = overall_mean(blocks.votes)

        def fit_and_evaluate(
            settings: FactorSettings,
        ) -> tuple[FactorModel, int, float | None]:
            model = _fit_factor_model(blocks, mean, settings)
            predictions = model.predict(split.held_out, broadcast=False)
            return (
                model,
                *predictions.agg(count("*"), rmse(col("predicted_rating"))).first(),
            )

        models, pair_counts, errors = zip(
            *map_concurrently(spark, fit_and_evaluate, grid), strict=True
        )
    # An empty holdout set gives no errors to compare, so fall back to the first grid point.
    best_index = errors.index(min(errors)) if pair_counts[0] else 0
    models[best_index].save(path)
    rows = [
        (s.rank, s.penalty, pair_counts[i], errors[i], i == best_index)
        for i, s in enumerate(grid)
    ]
    return create_literal_df(
        spark,
        rows,
        "rank int, penalty double, pairs bigint, rmse double, is_best boolean",
    )


def _fit_factor_model(
    blocks: RatingBlocks, mean: float, settings: FactorSettings
) -> FactorModel:
    factor_cols = [f"factor_{i}" for i in range(1, settings.rank + 1)]
    penalties = {"bias": settings.bias_penalty} | dict.fromkeys(
        factor_cols, settings.penalty
    )
    params = RidgeParams(mean, penalties, settings.penalty_per_vote)

    # Initialize from hashes rather than random numbers, so that task retries are deterministic.
    scale = INIT_SCALE / 2**63
    init_exprs = [
        f"xxhash64({settings.seed}, '{name}', movie_id) * {scale!r}D AS {name}"
        for name in factor_cols
    ]
    movies = blocks.movies.selectExpr("*", "0D AS bias", *init_exprs)
    for _ in range(settings.sweeps):
        movies = checkpoint(blocks.sweep(movies, params))
    return FactorModel(
        mean, checkpoint(blocks.customers(movies, params)), movies.drop("blocks")
    )
