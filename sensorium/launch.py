"""Start a continuous job from the command line.

``python -m sensorium threshold-alerts --brokers broker1:9092 --root hdfs:///jobs/alerts --settings events/settings
--lookup-format org.elasticsearch.spark.sql --lookup-option es.nodes=es1`` judges every new record of the topic until
it is stopped, and goes on from there when it is started again with the same ``--root``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorium.session import build_session
from sensorium.sources.tables import read_lookup
from sensorium.sources.topics import topic_stream
from sensorium.streaming import jobs as J
from sensorium.streaming import sensors as SN


@dataclass
class Inputs:
    """What a job can ask for: the records of the topic and the lookups, each read when asked for."""

    spark: SparkSession
    args: argparse.Namespace

    def records(self) -> DataFrame:
        a = self.args
        return topic_stream(self.spark, a.topic, a.brokers, a.archive, a.start, a.per_batch)

    def _lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, getattr(self.args, name), self.args.lookup_format, dict(self.args.lookup_option))

    def settings(self) -> DataFrame:
        return self._lookup("settings")

    def changes(self) -> DataFrame:
        return self._lookup("changes")

    def profiles(self) -> DataFrame:
        return self._lookup("profiles")


@dataclass
class Job:
    """A job by its command-line name: how to start it, the lookups it reads, and the topic it publishes on."""

    start: Callable[[Inputs, J.JobPaths, str], StreamingQuery | list[StreamingQuery]]
    lookups: tuple[str, ...] = ()
    publishes: str | None = None


def _closed_windows(given: Inputs, paths: J.JobPaths, topic: str) -> list[StreamingQuery]:
    """Final water alerts, and beside them the readings that would push the watermark ahead."""
    return [J.water_alert_job(given.records(), paths, topic, mode="append"), J.future_readings_job(given.records(), paths)]


JOBS = {
    "threshold-alerts": Job(lambda i, p, t: J.threshold_alert_job(i.records(), i.settings(), p, t), ("settings",), "events"),
    "geo-enrichment": Job(lambda i, p, t: J.geo_enrich_job(i.records(), i.profiles(), p, t), ("profiles",), "geoenriched"),
    "water-alerts": Job(lambda i, p, t: J.water_alert_job(i.records(), p, t), (), "events"),
    "final-water-alerts": Job(_closed_windows, (), "events"),
    "water-alerts-with-presence": Job(lambda i, p, t: J.water_presence_job(i.records(), p, t), (), "events"),
    "located-alerts": Job(lambda i, p, t: J.enriched_alert_jobs(i.records(), i.settings(), i.profiles, p, t),
                          ("settings", "profiles"), "events"),
    "alert-states": Job(lambda i, p, t: SN.alert_state_job(i.records(), i.settings(), p, t), ("settings",), "events"),
    "stuck-sensors": Job(lambda i, p, t: SN.stuck_sensor_job(i.records(), p, t), (), "events"),
    "alerts-by-latest-settings": Job(lambda i, p, _: J.settings_refresh_job(i.records(), i.settings, i.changes, p),
                                     ("settings", "changes")),
    "readings": Job(lambda i, p, _: J.readings_landing_job(i.records(), p)),
    "alert-counts": Job(lambda i, p, _: J.alert_counts_job(i.records(), i.settings(), p), ("settings",)),
    "record-quality": Job(lambda i, p, _: J.record_quality_job(i.records(), p)),
    "last-seen": Job(lambda i, p, _: J.device_last_seen_job(i.records(), p)),
    "distinct-readings": Job(lambda i, p, _: J.reading_dedup_job(i.records(), p)),
    "gateway-silence": Job(lambda i, p, _: J.gateway_silence_job(i.records(), p)),
    "water-sessions": Job(lambda i, p, _: J.water_sessions_job(i.records(), p)),
}


def _option(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Read the command line; ends with a message if the job lacks an input."""
    parser = argparse.ArgumentParser(prog="sensorium", description="Run a continuous job over the sensor topic.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--root", required=True, help="shared folder for checkpoints and result tables, one for each job")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka brokers, host:port with commas between")
    source.add_argument("--archive", help="folder with the Parquet files of a stored topic")
    parser.add_argument("--topic", default="sensor", help="topic with the sensor records")
    parser.add_argument("--publish-on", help="topic for the results, if not the job's own")
    parser.add_argument("--start", default="latest", choices=("latest", "earliest"), help="where a first start on Kafka begins")
    parser.add_argument("--per-batch", type=int, help="most records (Kafka) or files (archive) in a batch")
    when = parser.add_mutually_exclusive_group()
    when.add_argument("--every", default="10 seconds", help="time between two batches")
    when.add_argument("--once", action="store_true", help="stop after the records that are there")
    for name in ("settings", "changes", "profiles"):
        parser.add_argument(f"--{name}", help=f"where the {name} are: a path, or an index of the store")
    parser.add_argument("--lookup-format", default="parquet", help="Spark data source of these lookups")
    parser.add_argument("--lookup-option", type=_option, action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    missing = [f"--{name}" for name in JOBS[args.job].lookups if not getattr(args, name)]
    if missing:
        parser.error(f"{args.job} needs {' and '.join(missing)}")
    if args.publish_on and not JOBS[args.job].publishes:
        parser.error(f"{args.job} publishes nothing")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job until it is stopped or fails or, with ``--once``, has read all there is.

    If one of a job's queries fails, the others are stopped and the error is raised, so that
    whatever supervises the process can start it again.
    """
    args = parse(argv)
    job, spark = JOBS[args.job], build_session(f"sensorium {args.job}")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    paths = J.JobPaths(args.root.rstrip("/"), servers=args.brokers, trigger=trigger)
    started = job.start(Inputs(spark, args), paths, args.publish_on or job.publishes)
    running = started if isinstance(started, list) else [started]
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
