"""Estimates and models over readings: sketches, fits, clusters, scores.

Sketch-based estimates use Spark's mergeable aggregates
(``hll_sketch_agg`` is HyperLogLog, ``percentile_approx`` a
Greenwald-Khanna summary), so each task builds a small sketch and only the
sketches are shuffled. Line fits use ``regr_slope`` / ``regr_intercept``,
whose moment buffers also combine map-side. Clustering runs Spark ML's
k-means on one row per gateway.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timecols import MS_PER_DAY, utc_day
from sensorium.operators.selection import exact_medians
from sensorium.operators.usage import finite
from sensorium.sources.stores import written

#: Sensor types with numeric levels worth a distribution.
LEVEL_TYPES = ("gas", "battery", "temp", "humidity", "water", "power")

#: Time origin of the battery fit: 2026-02-01T00:00:00Z in epoch milliseconds.
FIT_ORIGIN_MS = 1_769_904_000_000

QUANTILE_ACCURACY = 10_000

#: More rounds than k-means ever needs for its centres to settle.
MOST_ROUNDS = 1_000_000


def approx_distinct_devices(readings: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct devices per gateway and UTC day; small sets are nearly exact."""
    return (readings.where(F.col("gatewayID").isNotNull() & F.col("deviceID").isNotNull()
                           & F.col("ts").isNotNull())
            .groupBy("gatewayID", utc_day("event_ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("deviceID", F.lit(14))).cast("double").alias("devices_est")))


def value_quantiles_by_type(readings: DataFrame) -> DataFrame:
    """Exact count and approximate p50, p95 and p99 of finite values per type."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = (readings.where(finite() & F.col("type").isin(*LEVEL_TYPES)).groupBy("type")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def heavy_hitters(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with the most records, counted exactly.

    Counting is a hash aggregation with map-side combine; the top ``k`` is a
    bounded top-k (TakeOrderedAndProject), not a global sort.
    """
    counts = (readings.where(F.col("gatewayID").isNotNull() & F.col("deviceID").isNotNull())
              .groupBy("gatewayID", "deviceID").agg(F.count(F.lit(1)).alias("c")))
    top = counts.orderBy(F.col("c").desc(), "gatewayID", "deviceID").limit(k)
    w = Window.orderBy(F.col("c").desc(), "gatewayID", "deviceID")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "gatewayID", "deviceID",
                      F.col("c").cast("double").alias("records_est"))


def threshold_recommendations(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Suggested gas ceiling (p99) and battery floor (p1) per gateway."""
    base = readings.where(F.col("gatewayID").isNotNull() & finite()
                          & F.col("type").isin("gas", "battery"))
    agg = base.groupBy("gatewayID", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.01, 0.99], QUANTILE_ACCURACY).alias("q"))
    suggested = F.when(F.col("type") == "gas", F.col("q")[1]).otherwise(F.col("q")[0])
    return agg.where(F.col("n") >= min_readings).select("gatewayID", "type", "n",
                                                        suggested.alias("suggested"))


def battery_depletion(dedup: DataFrame, min_readings: int = 10) -> DataFrame:
    """Least-squares line of battery level over days, and days until it reaches zero."""
    t = (F.col("event_ts") - F.lit(FIT_ORIGIN_MS)) / F.lit(MS_PER_DAY)
    fit = (dedup.where((F.col("type") == "battery") & finite()).withColumn("t", t)
           .groupBy("gatewayID", "deviceID")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.regr_slope("value", "t").alias("slope_per_day"),
                F.regr_intercept("value", "t").alias("intercept"),
                F.max("t").alias("last_t")))
    slope, icpt, last = F.col("slope_per_day"), F.col("intercept"), F.col("last_t")
    return (fit.where(F.col("readings") >= min_readings)
            .withColumn("days_to_empty", F.when(slope < 0, -(icpt + slope * last) / slope)))


def baseline_anomalies(dedup: DataFrame, limit: float = 5.0) -> DataFrame:
    """Readings more than ``limit`` median absolute deviations from their series median."""
    series = ["gatewayID", "deviceID", "type"]
    base = dedup.where(F.col("type").isin("temp", "humidity", "gas") & finite())
    medians = exact_medians(base, series, "value")
    dev = base.join(medians, series).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mads = exact_medians(dev, series, "_dev").withColumnRenamed("median", "mad")
    scored = dev.join(mads, series).where(F.col("mad") > 0).withColumn(
        "score", F.col("_dev") / F.col("mad"))
    return scored.where(F.col("score") > limit).select(*series, "event_ts", "value", "median",
                                                       "mad", "score")


def location_clusters(latest: DataFrame, k: int = 8, tol: float = 1e-6,
                      seed: int = 7) -> DataFrame:
    """k-means clusters of gateway locations, iterated until the centres settle.

    One row per gateway with usable coordinates: its cluster, the cluster
    centre and the gateway's distance to it in degrees. ``k`` is capped by
    the number of gateways.
    """
    places = latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & ~F.isnan("latitude") & ~F.isnan("longitude")
                          & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
                          & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    points = VectorAssembler(inputCols=["latitude", "longitude"],
                             outputCol="features").transform(places)
    n = points.count()
    if n == 0:
        return points.select("gatewayID", F.lit(0).alias("cluster"),
                             F.lit(0.0).alias("center_lat"), F.lit(0.0).alias("center_lon"),
                             F.lit(0.0).alias("distance"), "latitude", "longitude").limit(0)
    model = KMeans(k=max(1, min(k, n)), maxIter=MOST_ROUNDS, tol=tol, seed=seed,
                   featuresCol="features", predictionCol="cluster").fit(points)
    centres = model.clusterCenters()
    spark = latest.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster INT, center_lat DOUBLE, center_lon DOUBLE")
    assigned = model.transform(points).select("gatewayID", "latitude", "longitude",
                                              F.col("cluster").cast("int").alias("cluster"))
    out = assigned.join(F.broadcast(centre_df), ["cluster"])
    distance = F.sqrt((F.col("latitude") - F.col("center_lat")) ** 2
                      + (F.col("longitude") - F.col("center_lon")) ** 2)
    return out.select("gatewayID", "cluster", "center_lat", "center_lon",
                      distance.alias("distance"), "latitude", "longitude")


#: A group of readings describes normal behaviour from this many on, and if they vary.
MODEL_ROWS = 10


def normal_behaviour(readings: DataFrame) -> DataFrame:
    """Mean and spread of the values per gateway, type and hour of day.

    Where a group is thin or constant, the gateway's readings of the type stand in for
    it, and where these are too, all readings of the type.
    """
    finest, model = ["gatewayID", "type", "hour"], None
    for level in (finest, finest[:2], ["type"]):
        own = readings.groupBy(*level).agg(
            F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
        usable = (F.col("n") >= MODEL_ROWS) & (F.col("std") > 0) | F.lit(level == ["type"])
        own = own.select(*level, F.when(usable, F.struct("n", "mean", "std")).alias("own"))
        if model is None:
            model = own.withColumnRenamed("own", "model")
        else:
            other = own.select(*[F.col(c).alias(f"_{c}") for c in level], "own")
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in level])
            model = model.join(other, same, "left").select(*finest, F.coalesce("model", "own").alias("model"))
    return model.select(*[F.col(c).alias(f"_{c}") for c in finest], F.col("model.n").alias("model_n"),
                        F.col("model.mean").alias("model_mean"), F.col("model.std").alias("model_std"))


def anomaly_scores(readings: DataFrame) -> DataFrame:
    """Score every finite reading against its gateway's normal behaviour.

    ``score`` is the larger of two distances, both in standard deviations. One is that of
    the reading from :func:`normal_behaviour`. The other is that of the gateway's sensor
    types together in the same hour: several sensors that are each a little off add up.
    ``anomalous`` marks scores above 4.
    """
    hour = F.floor(F.col("event_ts") / F.lit(3_600_000))
    base = readings.where(finite()).select("kafka_partition", "kafka_offset", "gatewayID", "deviceID", "type", "event_ts", "value")
    # The model and the scores go over the readings six times; their payloads are decoded once.
    base = written(base, "finite-readings").withColumns({"slot": hour, "hour": F.pmod(hour, F.lit(24)).cast("int")})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("gatewayID", "type", "hour")])
    off = F.col("value") - F.col("model_mean")
    alone = base.join(normal_behaviour(base), same).withColumn(
        "own", F.when(off == 0, 0.0).otherwise(off / F.greatest(F.coalesce("model_std", F.lit(0.0)), F.lit(1e-9))))
    types = alone.groupBy("gatewayID", "slot", "type").agg(F.avg("own").alias("z"))
    # The sum of k squared standard normals has mean k and variance 2k.
    together = types.groupBy(F.col("gatewayID").alias("_g"), F.col("slot").alias("_s")).agg(
        ((F.sum(F.col("z") ** 2) - F.count("z")) / F.sqrt(2 * F.count("z"))).alias("joint"))
    scored = alone.join(together, F.col("gatewayID").eqNullSafe(F.col("_g")) & F.col("slot").eqNullSafe(F.col("_s")))
    score = F.greatest(F.abs("own"), F.col("joint"))
    return scored.select("kafka_partition", "kafka_offset", "gatewayID", "deviceID", "type", "event_ts", "value",
                         "model_mean", "model_std", score.alias("score"), (score > 4).alias("anomalous"))


def water_usage_forecast(readings: DataFrame) -> DataFrame:
    """Next-day water volume per meter from its daily volumes.

    ``readings`` hold each reading once, with a plausible event time. A least-squares
    line through all days of a meter that have data gives the day after the last one,
    zero at least. With a single day of history the forecast is that day's volume.
    """
    daily = (readings.where((F.col("type") == "water") & finite())
             .groupBy("gatewayID", "deviceID", utc_day("event_ts").alias("day")).agg(F.sum("value").alias("volume")))
    x = F.datediff("day", F.lit("2026-01-01")).cast("double")
    fit = (daily.withColumn("x", x).groupBy("gatewayID", "deviceID")
           .agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days_used"),
                F.avg("volume").alias("mean_volume"), F.regr_slope("volume", "x").alias("slope"),
                F.regr_intercept("volume", "x").alias("intercept"), F.max("x").alias("last_x")))
    line = F.col("intercept") + F.col("slope") * (F.col("last_x") + 1)
    forecast = F.greatest(F.coalesce(line, F.col("mean_volume")), F.lit(0.0))
    return fit.select("gatewayID", "deviceID", "last_day", F.date_add("last_day", 1).alias("forecast_day"),
                      "days_used", "mean_volume", forecast.alias("forecast_volume"))
