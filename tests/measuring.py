"""Collect scan and shuffle row counts from the event log for all Spark jobs run in a `with` block."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class PlanMetrics:
    """Row count metrics for every executed plan node."""

    def __init__(self) -> None:
        self._nodes: dict[int, tuple[str, str]] = {}
        self._by_task: dict[int, list[int]] = defaultdict(list)

    def scans(self, source_pattern: str = "") -> list[int]:
        """Return the output row count of each scan whose description matches `source_pattern`."""
        return [
            sum(task_counts)
            for task_counts in self._of(
                "number of output rows", f"^(FileScan|Scan JDBC).*{source_pattern}"
            )
        ]

    def cached_rows(self) -> int:
        """Return the total number of rows read from cached tables, including repeated reads."""
        return sum(map(sum, self._of("number of output rows", "^InMemoryTableScan")))

    def shuffles(self, pattern: str = "") -> list[int]:
        """Return the number of rows written by each exchange whose description matches `pattern`."""
        return [
            sum(task_counts)
            for task_counts in self._of("shuffle records written", pattern)
        ]

    def largest_share(self, least_rows: int) -> float:
        """Return the largest fraction of an exchange read by one task, among those with at least `least_rows` rows."""
        return max(
            max(task_counts) / sum(task_counts)
            for task_counts in self._of("records read", "")
            if sum(task_counts) >= least_rows
        )

    def take_in(self, event: dict) -> None:
        """Record the plan nodes and task metrics from one event log entry."""
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            for metric in node["metrics"]:
                self._nodes[metric["accumulatorId"]] = (
                    metric["name"],
                    node["simpleString"],
                )
        if event["Event"] == "SparkListenerTaskEnd":
            for accumulable in event["Task Info"]["Accumulables"]:
                if str(accumulable.get("Update")).isdigit():
                    self._by_task[accumulable["ID"]].append(int(accumulable["Update"]))

    def _of(self, metric_name: str, pattern: str) -> list[list[int]]:
        descriptions = {
            acc_id: description
            for acc_id, (name, description) in self._nodes.items()
            if name == metric_name
        }
        matching_ids = (
            acc_id
            for acc_id, description in descriptions.items()
            if re.search(pattern, description)
        )
        return [
            self._by_task[acc_id] for acc_id in matching_ids if self._by_task[acc_id]
        ]


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[PlanMetrics]:
    """Write the block's Spark event log to `folder`. The yielded metrics are populated only after the block exits."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    metrics = PlanMetrics()
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_bytes().splitlines():
        metrics.take_in(json.loads(line))
