"""Parquet table storage in a directory on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5, when
from pyspark.sql.types import StructType

from leadline.sources.counting import write_and_count
from leadline.sources.store import validate_table_name


@dataclass(frozen=True)
class Folder:
    """Stores each table at `<root>/<table>.parquet`, as a single file or a directory of files."""

    root: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root.rstrip('/')}/{validate_table_name(table)}.parquet"

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table with the given schema, without schema inference."""
        return spark.read.schema(schema).parquet(self.path(table))

    def replace(
        self,
        rows: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        Partitioned tables are rebalanced first: small partitions get one file each, while large ones
        are still written by many tasks. Disable `rebalance` if the rows are already clustered by partition.
        """
        if partition_by and rebalance:
            rows = rows.hint("rebalance", *partition_by)

        def write_parquet(df: DataFrame) -> None:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_by).parquet(self.path(table))

        return write_and_count(rows, write_parquet)


def safe_partition_value(value: Column) -> Column:
    """Return the string unchanged if it is short and path-safe, otherwise its MD5 hash.

    File systems reject long names and some characters, and Spark reads an empty partition value back
    as null. Tables partitioned by this value should keep the original string in another column.
    """
    return when(value.rlike(r"\A[A-Za-z0-9][\w-]{0,63}\z"), value).otherwise(md5(value))
