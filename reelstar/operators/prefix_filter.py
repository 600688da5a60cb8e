"""Prefix filtering: generate set-similarity candidates with no false negatives (after Xiao et al., 2008).

Sort all elements by ascending frequency. If two sets share n elements, n - 2 of those come after the second one.
A Jaccard index of t requires n to be at least t of the larger set, and 2t / (1 + t) of the smaller. So the two rarest
shared elements lie in a short prefix of the smaller set and a longer prefix of the larger. Frequent elements
sort last, so they only generate candidates for sets that contain little else.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelstar.operators.joins import expanding_join, lookup
from reelstar.operators.ordering import add_row_numbers
from reelstar.scratch import materialize, materialize_with_metrics


class PrefixFilter:
    """A prefix index over `sets`, which has one row per `member` and `element`, with the `size` of the member's set.

    `meetings` is the row count of the join in `candidates`, so callers can compare its cost with other strategies.
    """

    def __init__(self, sets: DataFrame, min_jaccard: float):
        self._threshold = threshold = f"{min_jaccard:.10f}BD"
        sets = materialize(sets)
        frequencies = sets.groupBy("element").agg(count("*").alias("holders"))
        ranked = add_row_numbers(
            lookup(sets, frequencies, ["element"]),
            ["member"],
            ["holders", "element"],
            "place",
        )
        short_prefixes = ranked.where(
            f"(size - place + 2) * (1 + {threshold}) >= 2 * {threshold} * size"
        )
        long_prefixes = ranked.where(f"size - place + 2 >= {threshold} * size")

        self._short = materialize(
            short_prefixes.selectExpr("element", "member AS member_a", "size AS size_a")
        )
        fan_out = self._short.groupBy("element").agg(count("*").alias("partners"))
        probes = lookup(
            long_prefixes.selectExpr("element", "member AS member_b", "size AS size_b"),
            fan_out,
            ["element"],
        )
        self._long, metrics = materialize_with_metrics(
            probes, meetings=F.sum("partners")
        )
        self.meetings = metrics["meetings"] or 0

    def candidates(self) -> DataFrame:
        """Return distinct (`member_a`, `member_b`) candidates, a superset of the pairs that meet the threshold."""
        threshold = self._threshold
        matches = expanding_join(self._long, self._short, "element", F.sum("partners"))
        filtered = matches.where(
            f"IF(size_a = size_b, member_a < member_b, size_a BETWEEN {threshold} * size_b AND size_b)"
        )
        pairs = filtered.groupBy("member_a", "member_b", "size_a", "size_b").count()
        allows_single_match = f"{threshold} * (size_a + size_b - 1) <= 1"
        return pairs.where(f"count >= 2 OR {allows_single_match}").select(
            "member_a", "member_b"
        )
