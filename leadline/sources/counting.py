"""Row count metrics observed while a job runs, and the run report that collects them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadline.sources.schemas import LONG, TEXT, build_schema

log = logging.getLogger(__name__)

_REPORT_SCHEMA = build_schema(stage=TEXT, table_name=TEXT, row_count=LONG)


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run a write and return the number of rows written, without a second pass."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def get_observed_counts(observation: Observation) -> dict[str, int] | None:
    """Return the counts observed in an executed plan, or None if Spark optimized that node away."""
    try:
        return observation.get or None
    except (
        Py4JJavaError
    ):  # PySpark cannot convert the empty row that Spark reports in that case.
        return None


def log_rows_read(table: str, row_count: int) -> None:
    """Log the number of rows extracted from a source table."""
    log.info("%s: %d rows read", table, row_count)


def log_rows_written(table: str, row_count: int) -> None:
    """Log the number of rows written to a table."""
    log.info("%s: %d rows written", table, row_count)


@dataclass
class RunReport:
    """The number of rows read and written in one run, by table."""

    read: dict[str, int] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with columns `stage, table_name, row_count`."""
        rows = [
            {"stage": stage, "table_name": table, "row_count": count}
            for stage, counts in asdict(self).items()
            for table, count in counts.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), _REPORT_SCHEMA)
