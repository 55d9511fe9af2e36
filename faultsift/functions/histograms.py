"""Cumulative duration histograms whose partial aggregates can be merged by summing."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
)


@dataclass(frozen=True)
class Histogram:
    """Histogram with inclusive bucket upper bounds in seconds and a final ``+Inf`` bucket.

    State is stored in the additive ``totals`` columns: ``sum_ms``, one count per bound, and
    ``observations``. Integer milliseconds sum exactly, so results do not depend on merge order.
    """

    bounds_s: tuple[float, ...]

    @property
    def buckets(self) -> list[str]:
        """Names of the cumulative count columns, in ascending order of upper bound."""
        return [
            *(f"bucket_{index}" for index in range(len(self.bounds_s))),
            "observations",
        ]

    @property
    def totals(self) -> list[str]:
        """Names of all the additive columns."""
        return ["sum_ms", *self.buckets]

    def observe(self, duration_ms: str) -> list[Column]:
        """Return aggregate expressions that compute ``totals`` from raw durations."""
        seconds = col(duration_ms) / 1000
        counts = [
            *(count_if(seconds <= bound) for bound in self.bounds_s),
            F.count("*"),
        ]
        return [
            F.sum(col(duration_ms).cast("double")).alias("sum_ms"),
            *(
                count.alias(name)
                for count, name in zip(counts, self.buckets, strict=True)
            ),
        ]

    def merge(self) -> list[Column]:
        """Return aggregate expressions that sum partial ``totals``."""
        return [F.sum(name).alias(name) for name in self.totals]

    def sum_s(self) -> Column:
        """Return the total duration in seconds."""
        return col("sum_ms") / 1000

    def bucket_rows(self) -> Column:
        """Return a generator column that emits one ``le``, ``bucket_count`` row per bucket."""
        labels = [*(f"{bound:g}" for bound in self.bounds_s), "+Inf"]
        rows = [
            struct(lit(label).alias("le"), col(name).alias("bucket_count"))
            for label, name in zip(labels, self.buckets, strict=True)
        ]
        return inline(array(*rows))

    def quantile(self, percentile: int, min_s: Column, max_s: Column) -> Column:
        """Estimate a percentile in seconds by interpolating within the bucket that contains it.

        Bucket bounds are clamped to the observed min and max, including the two open-ended buckets.
        """
        rank = expr(f"(observations * {percentile} + 99) DIV 100")
        counts = array(*self.buckets)
        bounds = lit([float(bound) for bound in self.bounds_s])
        index = size(F.filter(counts, lambda count: count < rank))
        prev_count = coalesce(get(counts, index - 1), lit(0))
        low = greatest(get(bounds, index - 1), min_s)
        high = least(get(bounds, index), max_s)
        return least(
            high,
            low
            + (high - low) * (rank - prev_count) / (get(counts, index) - prev_count),
        )


# Bucket bounds in seconds for request latencies and background task durations.
REQUEST_HISTOGRAM = Histogram((0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10))
TASK_HISTOGRAM = Histogram((0.1, 0.3, 0.5, 0.8, 1.2, 1.5, 2))
