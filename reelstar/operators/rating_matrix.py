"""The customer-by-movie matrix, partitioned once for algorithms that alternate between customers and movies."""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from reelstar.operators.joins import (
    FIELD_BYTES,
    PartitionedRows,
    fits_broadcast,
    choose_partition_count,
)
from reelstar.scratch import checkpoint_with_metrics, materialize


class RatingMatrix:
    """One row per `customer_id` and `movie_id`, partitioned by customer and cached until the `with` block ends.

    Each step joins one side's numeric values to the links and aggregates by the other side. If the movie
    values can be broadcast, a full iteration shuffles only per-movie partial sums. Otherwise the links
    are cached a second time, partitioned by movie. Hot customer and movie keys are salted in both cases.
    """

    def __init__(self, links: DataFrame):
        self.links = materialize(links)
        self._spark = links.sparkSession
        links_per_movie = self.links.groupBy("movie_id").agg(count("*").alias("links"))
        self.movies, metrics = checkpoint_with_metrics(
            links_per_movie, movies=count("*"), links=F.sum("links")
        )
        self.movie_count: int = metrics["movies"]
        self.link_count: int = metrics["links"] or 0
        self._layouts: list[PartitionedRows] = []
        self._by_customer = self._lay_out("customer_id")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for layout in self._layouts:
            layout.release()

    def per_customer(self, movie_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join `movie_values` to the links and aggregate by customer."""
        if fits_broadcast(
            self._spark,
            self.movie_count * (len(movie_values.columns) + 1) * FIELD_BYTES,
        ):
            joined = self._by_customer.rows.join(broadcast(movie_values), "movie_id")
        else:
            joined = self._by_movie.join(movie_values)
        return joined.groupBy("customer_id").agg(*aggregates)

    def per_movie(self, customer_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join `customer_values` to the links and aggregate by movie."""
        return (
            self._by_customer.join(customer_values).groupBy("movie_id").agg(*aggregates)
        )

    @cached_property
    def _by_movie(self) -> PartitionedRows:
        return self._lay_out("movie_id")

    def _lay_out(self, key: str) -> PartitionedRows:
        layout = PartitionedRows(
            self.links, key, choose_partition_count(self._spark, self.link_count)
        )
        self._layouts.append(layout)
        return layout
