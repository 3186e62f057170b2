"""SparkSession factory with defaults tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Training runs many short jobs, so per-job overhead matters. Unix domain sockets avoid TCP
    # latency on every Python task, and call-site capture costs milliseconds per column.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. `master` defaults to the spark-submit setting."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("vectormill").config(map=SPARK_CONFIG)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()
