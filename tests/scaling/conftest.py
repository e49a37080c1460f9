"""Fixture for collecting shuffle and I/O metrics from the Spark event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass

import pytest

from tests.support import settings


@dataclass
class DataMovementMetrics:
    """Shuffle and I/O metrics aggregated across tasks.

    ``rows`` counts rows shuffled or written. ``largest_task`` is the maximum number of shuffle records read by one task.
    """

    rows: int = 0
    largest_task: int = 0
    shuffled_bytes: int = 0
    scanned_rows: int = 0


@pytest.fixture
def movement(spark, tmp_path_factory):
    @contextmanager
    def measure():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = DataMovementMetrics()
        jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
            if task := event.get("Task Metrics"):
                metrics.rows += task["Shuffle Write Metrics"]["Shuffle Records Written"]
                metrics.rows += task["Output Metrics"]["Records Written"]
                metrics.shuffled_bytes += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.scanned_rows += task["Input Metrics"]["Records Read"]
                metrics.largest_task = max(
                    metrics.largest_task,
                    task["Shuffle Read Metrics"]["Total Records Read"],
                )
        assert metrics.rows > 0

    return measure
