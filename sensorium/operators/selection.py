"""Exact medians of series of any length, without bringing a series together in one task.

The values of a series are counted first. As long as many different ones are left, the range that
holds the median is cut into equal parts and replaced by the part with the median's rank. The few
values at the end are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.sources.stores import written

#: Most different values that are put in order, and number of parts of a range.
MOST_VALUES = 1 << 16


def exact_medians(df: DataFrame, series: Sequence[str], value: str, most: int = MOST_VALUES) -> DataFrame:
    """The ``series`` columns and their ``median``, which lies halfway between the middle two of an even number.

    ``value`` is finite or null; null values don't count. Series columns aren't null.
    """
    counts = written(df.where(F.col(value).isNotNull()).groupBy(*series, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")), "value-counts")
    whole = counts.groupBy(*series).agg(F.sum("_n").alias("_all"), *_range())
    # An odd number of values has a single middle one.
    ranks = F.array_distinct(F.array(F.expr("(_all - 1) div 2"), F.expr("_all div 2")))
    open_ranks = written(whole.select(*series, "_low", "_high", "_values", F.posexplode(ranks).alias("_which", "_rank")), "ranges")
    key, found = [*series, "_which"], []
    while True:
        own = counts.join(open_ranks, list(series)).where(F.col("_v").between(F.col("_low"), F.col("_high")))
        found.append(_at_rank(own.where(F.col("_values") <= most), key, "_v").select(*key, "_v"))
        wide = own.where(F.col("_values") > most)
        if not open_ranks.where(F.col("_values") > most).take(1):
            break
        # Halves keep the difference of two large values from overflowing.
        share = (F.col("_v") / 2 - F.col("_low") / 2) / (F.col("_high") / 2 - F.col("_low") / 2)
        parts = wide.groupBy(*key, "_rank", F.least(F.floor(share * most), F.lit(most - 1)).alias("_part")).agg(
            F.sum("_n").alias("_n"), *_range())
        left = _at_rank(parts, key, "_part")
        open_ranks = written(left.select(*key, "_low", "_high", "_values", (F.col("_rank") - F.col("_below")).alias("_rank")), "ranges")
    return reduce(DataFrame.union, found).groupBy(*series).agg((F.min("_v") / 2 + F.max("_v") / 2).alias("median"))


def _range() -> list[Column]:
    return [F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.count(F.lit(1)).alias("_values")]


def _at_rank(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Of each key, the row that holds the value of its rank; ``_below`` counts the values before it."""
    upto = F.sum("_n").over(Window.partitionBy(*key).orderBy(order))
    return rows.withColumn("_below", upto - F.col("_n")).where(
        (F.col("_below") <= F.col("_rank")) & (F.col("_rank") < F.col("_below") + F.col("_n")))
