"""Order-dependent operators per series: previous reading, sessions, trailing means.

A window function partitioned by series alone puts a whole series into one
task; a device that sends a large share of all records would then be sorted
by a single core. Everything here partitions by (series, time bucket)
instead and repairs the bucket edges from one summary row per bucket:

* the previous row of a bucket's first row is the last row of the nearest
  earlier bucket of the series, so each bucket's last row is copied into the
  bucket that follows it;
* sessions are put together from bucket summaries alone;
* a trailing time frame that reaches into the previous bucket sees a copy
  of that bucket's last ``span`` of rows, so no frame needs a second bucket.

So the largest sort is one series over one bucket, and the edge repair
costs one small aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timecols import MS_PER_DAY, MS_PER_HOUR, floor_to

_B = "_bucket"


def previous_in_series(df: DataFrame, series: Sequence[str], order: str,
                       tiebreak: Sequence[str] = (), carry: Sequence[str] = (),
                       bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each ``carry`` column.

    The previous row is the one just before in (order, *tiebreak) order
    within the same series; null for the first row of a series. ``order``
    must be an epoch-millisecond column without nulls.
    """
    series, tiebreak, carry = list(series), list(tiebreak), list(carry)
    fields = [order, *carry]
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    sort = [order, *tiebreak]
    own = df.withColumns({_B: floor_to(order, bucket_ms), "_own": F.lit(True)})
    # Without a struct to order by, the last rows are found by hashing instead of sorting.
    newest = F.struct(*sort) if tiebreak else F.col(order)
    last = own.groupBy(*series, _B).agg(*[F.max_by(c, newest).alias(c) for c in fields])
    following = F.lead(_B).over(Window.partitionBy(*series).orderBy(_B))
    context = last.withColumn(_B, following).where(F.col(_B).isNotNull()).withColumn("_own", F.lit(False))
    previous = F.lag(packed).over(Window.partitionBy(*series, _B).orderBy(*sort))
    found = own.unionByName(context, allowMissingColumns=True).withColumn("_prev", previous).where("_own")
    return found.select(*df.columns, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in fields])


def sessions(df: DataFrame, series: Sequence[str], order: str, gap_ms: int,
             measures: Mapping[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """One row per session: the series, ``start``, ``end`` and ``measures``.

    A new session begins after a gap of more than ``gap_ms`` in the epoch
    milliseconds ``order``. Each measure names an aggregate that can be applied to
    its own results (sum, least, greatest) and the column it is taken of. Rows are
    first combined per bucket of ``gap_ms``: two rows of one bucket never lie in
    different sessions, so only the buckets of a series are compared with each
    other, however many rows they stand for.
    """
    ends = {"start": (F.min, F.col(order)), "end": (F.max, F.col(order))}
    buckets = df.groupBy(*series, floor_to(order, gap_ms).alias(_B)).agg(
        *[f(c).alias(name) for name, (f, c) in {**ends, **measures}.items()])
    in_order = Window.partitionBy(*series).orderBy(_B)
    opens = F.coalesce(F.col("start") - F.lag("end").over(in_order) > gap_ms, F.lit(True))
    numbered = buckets.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(in_order))
    return numbered.groupBy(*series, "_session").agg(
        *[f(F.col(name)).alias(name) for name, (f, _) in {**ends, **measures}.items()]).drop("_session")


def trailing_frame(df: DataFrame, series: Sequence[str], order: str, span_ms: int,
                   value: str, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Add ``frame_mean`` and ``frame_count`` over rows with order in ``[t - span, t]``.

    Rows in the last ``span_ms`` of a bucket are copied into the next bucket
    as context, so each frame lies inside one (series, bucket) partition.
    """
    if span_ms > bucket_ms:
        raise ValueError("span must not exceed the bucket")
    own = df.withColumn(_B, floor_to(order, bucket_ms)).withColumn("_own", F.lit(True))
    context = (own.where(F.col(order) - F.col(_B) >= F.lit(bucket_ms - span_ms))
               .withColumn(_B, F.col(_B) + F.lit(bucket_ms)).withColumn("_own", F.lit(False)))
    w = Window.partitionBy(*series, _B).orderBy(order).rangeBetween(-span_ms, 0)
    framed = (own.unionByName(context)
              .withColumn("frame_mean", F.avg(value).over(w))
              .withColumn("frame_count", F.count(value).over(w)))
    return framed.where("_own").drop("_own", _B)


def latest_of_each(df: DataFrame, series: Sequence[str], order: Sequence[str], kinds: Mapping[str, Column],
                   bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Add for each of ``kinds`` the last non-null value up to and including the row.

    ``order`` starts with an epoch-millisecond column. Rows are sorted within buckets of time;
    what a bucket starts with comes from the last values of the buckets before it.
    """
    kept = df.withColumns({**{f"_{k}": c for k, c in kinds.items()}, _B: floor_to(order[0], bucket_ms)})
    upto = Window.partitionBy(*series, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = [F.max_by(f"_{k}", F.when(F.col(f"_{k}").isNotNull(), F.struct(*order))).alias(f"_{k}") for k in kinds]
    before = Window.partitionBy(*series).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = kept.groupBy(*series, _B).agg(*last).select(
        *[F.col(c).alias(f"_of_{c}") for c in (*series, _B)],
        *[F.last(f"_{k}", ignorenulls=True).over(before).alias(f"_before_{k}") for k in kinds])
    found = kept.withColumns({k: F.last(f"_{k}", ignorenulls=True).over(upto) for k in kinds})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*series, _B)])
    return found.join(carried, same).select(*df.columns, *[F.coalesce(k, f"_before_{k}").alias(k) for k in kinds])


def level_shifts(df: DataFrame, series: Sequence[str], order: str, value: str, least_score: float = 1.358,
                 bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Series whose level shifted: ``readings, shift_ts, mean_before, mean_after, score`` of each.

    The cumulative sum of a series' distances from its mean is furthest from zero just before the
    shift. Sums run within buckets of time and start from the total of the buckets before, so a
    series is spread over tasks. The usual 5 % level of the test is 1.358.
    """
    stats = df.groupBy(*series).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_std"),
        (F.min(value) < F.max(value)).alias("_varies")).where("_varies")
    rows = df.join(stats, list(series)).select(*df.columns, "readings", "_mean", "_std", floor_to(order, bucket_ms).alias(_B),
                                               (F.col(value) - F.col("_mean")).alias("_off"))
    before = Window.partitionBy(*series).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*series, _B).agg(F.sum("_off").alias("_sum"), F.count(F.lit(1)).alias("_rows")).select(
        *series, _B, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_sum", "_rows")])
    earlier = Window.partitionBy(*series, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(totals, [*series, _B]).withColumns({
        "_sum": F.col("_sum_before") + F.coalesce(F.sum("_off").over(earlier), F.lit(0.0)),
        "_k": F.col("_rows_before") + F.count("_off").over(earlier)}).where("_k > 0")
    best = sums.groupBy(*series).agg(F.max_by(F.struct("readings", "_mean", "_std", "_sum", "_k", F.col(order).alias("shift_ts")),
                                              F.struct(F.abs("_sum"), -F.col("_k"))).alias("b")).select(*series, "b.*")
    score = F.abs("_sum") / (F.col("_std") * F.sqrt("readings"))
    return best.withColumn("score", score).where(F.col("score") > least_score).select(
        *series, "readings", "shift_ts", (F.col("_mean") + F.col("_sum") / F.col("_k")).alias("mean_before"),
        (F.col("_mean") - F.col("_sum") / (F.col("readings") - F.col("_k"))).alias("mean_after"), "score")


def joined_runs(parts: DataFrame, series: Sequence[str]) -> DataFrame:
    """Put runs of equal values together from their parts: ``value, from, to, readings``.

    A part goes on with the one before it if the values are equal, unless ``opens`` says that
    other values lie between them.
    """
    in_order = Window.partitionBy(*series).orderBy("from")
    opens = F.col("opens") | F.coalesce(F.col("value") != F.lag("value").over(in_order), F.lit(True))
    numbered = parts.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(in_order))
    return numbered.groupBy(*series, "_run").agg(
        F.min_by("value", "from").alias("value"), F.min("from").alias("from"), F.max("to").alias("to"),
        F.sum("readings").alias("readings")).drop("_run")


def state_changes(readings: DataFrame, last: DataFrame, series: Sequence[str], bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """The readings that change whether their series is ``alerting``, in the order in which they arrived.

    ``last`` has the reading that each series stood at before, with ``raised_ts``, the time of the
    reading that last raised it. Readings that are no newer than an earlier arrival are left out. Adds
    ``changed``, and ``is_new``, which is false for rows of ``last``. The reading at which each series
    then stands is returned too, changed or not, and so is ``last``. A series starts within its limits
    and has no null in its columns.

    Readings are compared within buckets of arrival time. Of the buckets before, only their newest
    reading matters, and only changes go on to the search for what last raised a series.
    """
    arrival = ["_at", "kafka_ts", "kafka_partition", "kafka_offset"]
    rows = (readings.select(*last.columns).withColumns({"is_new": F.lit(True), "_at": F.unix_millis("kafka_ts")})
            .unionByName(last.withColumns({"is_new": F.lit(False), "_at": F.lit(0).cast("bigint")})))
    in_order = Window.partitionBy(*series, _B).orderBy(*arrival)
    earlier = F.max("event_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newest = rows.withColumn(_B, floor_to("_at", bucket_ms)).withColumn("_earlier", earlier).where(
        "_earlier IS NULL OR event_ts > _earlier").withColumn("_prev", F.lag("alerting").over(in_order))
    # Among equal times the first arrival counts.
    end = F.struct("event_ts", (-F.col(_B)).alias("_first"), "alerting")
    ends = newest.groupBy(*series, _B).agg(F.max(end).alias("_end"))
    before = Window.partitionBy(*series).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*series, _B, F.max("_end").over(before).alias("_past"), F.col("_end.event_ts").alias("_end_ts"),
                          (F.col("_end") == F.max("_end").over(Window.partitionBy(*series))).alias("_stands"))
    followed = newest.join(carried, [*series, _B]).where("_past IS NULL OR event_ts > _past.event_ts")
    first = F.col("_earlier").isNull() | F.coalesce(F.col("_earlier") <= F.col("_past.event_ts"), F.lit(False))
    stood = F.coalesce(F.when(first, F.col("_past.alerting")).otherwise(F.col("_prev")), F.lit(False))
    marked = followed.withColumn("changed", F.col("is_new") & (F.col("alerting") != stood)).where(
        F.col("changed") | ~F.col("is_new") | F.col("_stands") & (F.col("event_ts") == F.col("_end_ts")))
    raised = F.when(F.col("changed") & F.col("alerting"), F.col("event_ts")).otherwise(F.col("raised_ts"))
    return latest_of_each(marked.select(*last.columns, "is_new", "changed", "_at"), series, arrival, {"_raised": raised}, bucket_ms) \
        .withColumn("raised_ts", F.col("_raised")).select(*last.columns, "is_new", "changed")
