"""Change history for all fields, as a deduplicated archive and as validity intervals (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit
from pyspark.sql.types import StructType

from leadline.functions.numbers import sum_or_zero
from leadline.functions.ordering import CHANGE_ORDER
from leadline.operators.deliveries import deduplicate_changes
from leadline.operators.history import CHANGE_DEDUP_KEYS, select_with_issue_id
from leadline.operators.timeline import Timeline, running_sum
from leadline.sources.batches import month_partition
from leadline.sources.counting import log_rows_written
from leadline.sources.folder import Folder, safe_partition_value
from leadline.sources.schemas import CHANGELOG_SCHEMA, TEXT, build_schema
from leadline.sources.targets import Location, resolve_output_folder
from leadline.sources.tracker import Source, Tracker

_TABLE = "changelog_archive"
_SCHEMA = StructType(
    [*CHANGELOG_SCHEMA, *build_schema(project_key=TEXT, project=TEXT, month=TEXT)]
)


def write_archive(tracker: Tracker, folder: Folder) -> int:
    """Overwrite the archive with deduplicated changes, keeping the earliest load of each. Return the row count."""
    project_partition = safe_partition_value(col("project_key")).alias("project")
    issue_projects = select_with_issue_id(
        tracker.issues, "project_key", project_partition
    )
    changes = deduplicate_changes(
        tracker.changelog.select(*CHANGE_DEDUP_KEYS, "loaded_at"), issue_projects
    )
    archive_df = changes.select("*", month_partition("created"))
    return folder.replace(
        archive_df, _TABLE, partition_by=["project", "month"], rebalance=False
    )


def read_archive(
    spark: SparkSession,
    folder: Folder,
    project: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Read archived changes, optionally pruning partitions by project and by 'YYYY-MM' months.

    The result can be used in place of a tracker's changelog.
    """
    changes = folder.read(spark, _TABLE, _SCHEMA)
    if project is not None:
        partition_filter = col("project") == safe_partition_value(lit(project))
        changes = changes.where(partition_filter & (col("project_key") == project))
    if months is not None:
        changes = changes.where(col("month").isin(*months))
    return changes.drop("project")


def changelog_archive(
    spark: SparkSession, source: Source, target: Location = None
) -> DataFrame:
    """Archive the changelog partitioned by project and month, and return per-partition statistics."""
    folder = Folder(resolve_output_folder(spark, target, "archive"))
    log_rows_written(_TABLE, write_archive(Tracker.open(spark, source), folder))
    text_chars = sum_or_zero(length("from_string")) + sum_or_zero(length("to_string"))
    return (
        read_archive(spark, folder)
        .groupBy("project_key", "month")
        .agg(
            count("*").alias("changes"),
            count_distinct("issue_id").alias("issues"),
            F.max("loaded_at").alias("last_loaded_at"),
            text_chars.alias("text_chars"),
        )
    )


def field_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every value of each issue field, with its version number and validity interval."""
    partition_cols = ["issue_id", "field_id"]
    changes = Tracker.open(spark, source).changelog.select(*CHANGE_DEDUP_KEYS)
    versions = (
        Timeline.of(
            changes.where("field_id is not null and created is not null"),
            partition_cols,
            CHANGE_ORDER,
        )
        .with_next(valid_to="created")
        .without_repeats()
        .with_running(version=running_sum(lit(1)))
    )
    return versions.rows.selectExpr(
        *partition_cols,
        "version",
        "to_string as value",
        "created as valid_from",
        "valid_to",
    )
