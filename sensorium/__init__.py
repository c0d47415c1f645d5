"""Sensor telemetry analytics on Spark.

Gateways forward smart-home sensor readings as JSON records. This package
decodes them into typed readings, judges readings against per-device alert
settings, adds gateway locations, keeps water totals over event-time windows
and reports on the health of the feed. Every operator is a DataFrame
transformation that works on batch tables and on Structured Streaming
sources alike; I/O lives at the edges in :mod:`sensorium.sources`.
"""

__version__ = "0.1.0"
