"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, raise_error
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from leadline.functions.times import format_utc_timestamp
from leadline.sources.schemas import conform_to_schema
from leadline.sources.store import validate_table_name
from leadline.sources.workspace import Workspace

log = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3
_TEXT_SUFFIX = "__text"
# The java.sql.Types codes for CHAR, VARCHAR and NVARCHAR. Unlike LOB types, these support comparison.
_COMPARABLE_TEXT_JDBC_TYPES = (1, 12, -9)


@dataclass(frozen=True)
class Database:
    """A database that uses ANSI identifier quoting, such as PostgreSQL or Greenplum.

    Timestamp columns without a time zone hold UTC. They are transferred as strings, because JDBC
    would convert them through each JVM's default time zone, where DST can repeat or skip an hour.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Additional Spark JDBC options, such as `user`, `password` or `batchsize`."""
    table_names: Mapping[str, str] = field(default_factory=dict)
    """Maps logical table names to physical names, where they differ."""
    connections: int = 8
    """The maximum number of connections per read or write."""
    split_by: Mapping[str, str] = field(
        default_factory=lambda: {"changelog": "created"}
    )
    """The JDBC partition column for each table; defaults to its first ID column. Partitioning the
    changelog by time avoids skew from issues with many bot-generated changes."""

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        equal_to: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the columns in `schema` from a table, using parallel range partitions.

        `equal_to` keeps the rows whose string columns exactly match the given values. The values are
        pushed down as literals that Spark escapes. They are then rechecked with a binary comparison,
        because the database's collation may ignore case or trailing spaces.
        """
        rows = self._scan(spark, table, schema)
        for column, value in (equal_to or {}).items():
            actual, expected = col(column), lit(value)
            # With a plain equality here, the optimizer would drop the binary comparison as redundant.
            rows = rows.where(actual.between(expected, expected))
            rows = rows.where(actual.cast("binary") == expected.cast("binary"))
        return conform_to_schema(
            _adapt_to_schema(rows, self._name(table), schema), schema
        )

    def fetch(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        workspace: Workspace,
        where: str = "true",
    ) -> DataFrame:
        """Like `read`, but eagerly materialize the rows matching a SQL predicate in a workspace."""
        rows = workspace.save(
            "rows", self._scan(spark, table, schema).where(where)
        ).rows
        return conform_to_schema(
            _adapt_to_schema(rows, self._name(table), schema), schema
        )

    def replace(self, rows: DataFrame, table: str) -> int:
        """Overwrite the table's schema and data with `rows`, and return the row count.

        The rows are loaded into a staging table and swapped in with one transaction, so readers never
        see a partial load and a failed run leaves the old table in place. A task that is lost just
        after its commit is retried and duplicates its rows; validating the row count catches that.
        """
        spark, name = rows.sparkSession, self._name(table)
        staging_table = f"{name}__incoming"
        # Materialize first so that the connection limit does not cap the computation's parallelism.
        with Workspace(spark, "database-load") as workspace:
            rows, counts = workspace.save("rows", rows)
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self._save(rows, staging_table)
                loaded_count = (
                    self._load(
                        spark, query=f'SELECT COUNT(*) AS "n" FROM {staging_table}'
                    )
                    .first()
                    .n
                )
                if loaded_count == counts["row_count"]:
                    self._swap(spark, staging_table, name)
                    return loaded_count
                log.warning(
                    "%s holds %d rows instead of %d",
                    staging_table,
                    loaded_count,
                    counts["row_count"],
                )
        raise RuntimeError(f"could not load {name} without lost or doubled rows")

    def _name(self, table: str) -> str:
        return validate_table_name(self.table_names.get(table, table))

    def _options(self, **overrides: str) -> dict[str, str]:
        return {
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.options,
            "url": self.url,
            **overrides,
        }

    def _load(self, spark: SparkSession, **options: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self._options(**options)).load()

    def _save(self, rows: DataFrame, name: str) -> None:
        timestamp_cols = [
            column.name
            for column in rows.schema
            if isinstance(column.dataType, TimestampType)
        ]
        text_cols = {
            column + _TEXT_SUFFIX: format_utc_timestamp(column)
            for column in timestamp_cols
        }
        options = self._options(dbtable=name, numPartitions=str(self.connections))
        rows.withColumns(text_cols).write.format("jdbc").options(**options).mode(
            "overwrite"
        ).save()
        ntz_cols = (
            self._zoneless_columns(rows.sparkSession, name) if timestamp_cols else []
        )
        for column in timestamp_cols:
            with self._connection(rows.sparkSession) as connection, _transaction(
                connection
            ) as statement:
                text_col = f'"{column}{_TEXT_SUFFIX}"'
                if column in ntz_cols:
                    timestamp_expr = self._timestamp_of(
                        f"CAST({text_col} AS VARCHAR(40))"
                    )
                    statement.executeUpdate(
                        f'UPDATE {name} SET "{column}" = {timestamp_expr}'
                    )
                statement.executeUpdate(f"ALTER TABLE {name} DROP COLUMN {text_col}")

    def _scan(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema` that exist in the table."""
        name = self._name(table)
        ntz_cols = [
            column
            for column in self._zoneless_columns(spark, name)
            if column in schema.names
        ]
        text_exprs = "".join(
            f', {self._timestamp_text(column)} AS "{column}{_TEXT_SUFFIX}"'
            for column in ntz_cols
        )
        source = (
            f"(SELECT own.*{text_exprs} FROM {name} own) with_texts"
            if ntz_cols
            else name
        )

        first_id_col = next(
            (f.name for f in schema if isinstance(f.dataType, LongType)),
            schema.names[0],
        )
        partition_col = self.split_by.get(table, first_id_col)
        if self.connections == 1:
            rows = self._load(spark, dbtable=source)
        elif partition_col in schema.names and isinstance(
            schema[partition_col].dataType, StringType
        ):
            predicates = self._text_ranges(spark, name, partition_col)
            rows = spark.read.jdbc(
                self.url, source, predicates=predicates, properties=self._options()
            )
        else:
            rows = self._load(
                spark, dbtable=source, **self._ranges(spark, table, partition_col)
            )
        utc_cols = {
            column: concat(column + _TEXT_SUFFIX, lit("Z")).cast("timestamp")
            for column in ntz_cols
        }
        return rows.withColumns(utc_cols).select(
            *(column for column in schema.names if column in rows.columns)
        )

    def _zoneless_columns(self, spark: SparkSession, name: str) -> list[str]:
        table_schema = self._load(spark, dbtable=name, preferTimestampNTZ="true").schema
        return [
            column.name
            for column in table_schema
            if isinstance(column.dataType, TimestampNTZType)
        ]

    def _timestamp_of(self, text_expr: str) -> str:
        # Derby's CAST converts through the JVM time zone, while its TIMESTAMP() function does not.
        return (
            f"TIMESTAMP({text_expr})"
            if self._is_derby
            else f"CAST({text_expr} AS TIMESTAMP)"
        )

    def _timestamp_text(self, column: str) -> str:
        text_expr = f'CAST("{column}" AS VARCHAR(40))'
        if not self._is_derby:
            return text_expr
        # Derby formats timestamps in the JVM time zone, but returns individual fields as stored.
        day, hour, minute = (
            f'TRIM(CHAR({part}("{column}")))' for part in ("DATE", "HOUR", "MINUTE")
        )
        return f"{day} || ' ' || {hour} || ':' || {minute} || SUBSTR({text_expr}, 17)"

    def _text_ranges(self, spark: SparkSession, name: str, column: str) -> list[str]:
        """Build partition predicates at a string column's quantiles. Each row matches one, under any collation."""
        boundaries = []
        from_clause = f'FROM {name} WHERE "{column}" IS NOT NULL'
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f'SELECT "{column}" {from_clause} AND 1 = 0'
            ).getMetaData()
            if metadata.getColumnType(1) not in _COMPARABLE_TEXT_JDBC_TYPES:
                return ["1 = 1"]
            row_count = int(_fetch_scalar(statement, f"SELECT COUNT(*) {from_clause}"))
            for partition in range(1, self.connections):
                offset_clause = f"ORDER BY 1 OFFSET {row_count * partition // self.connections} ROWS FETCH FIRST 1 ROW ONLY"
                value = _fetch_scalar(
                    statement, f'SELECT "{column}" {from_clause} {offset_clause}'
                )
                # Use only a prefix of safe characters to prevent SQL injection from stored values.
                boundaries.append(re.match(r"[\w .@-]{0,64}", value)[0])
        quoted_col = f'"{column}"'
        upper_bounds = [
            f"{quoted_col} IS NOT NULL AND {quoted_col} < '{boundary}'"
            for boundary in boundaries
        ]
        return [
            " AND ".join(
                [predicate, *(f"NOT ({previous})" for previous in upper_bounds[:index])]
            )
            for index, predicate in enumerate([*upper_bounds, "1 = 1"])
        ]

    def _ranges(self, spark: SparkSession, table: str, column: str) -> dict[str, str]:
        """Return JDBC partitioning options. Spark leaves the outer ranges unbounded, so no row is missed."""
        bounds_query = f'SELECT MIN("{column}") AS "low", MAX("{column}") AS "high" FROM {self._name(table)}'
        low, high = self._load(spark, query=bounds_query).first()
        if low is None:
            return {}
        if isinstance(low, datetime):
            # A stride of at least one day keeps the partition boundaries in order when DST ends.
            low = low.date()
            high = high.date() + timedelta(days=self.connections)
        return {
            "partitionColumn": column,
            "lowerBound": str(low),
            "upperBound": str(high),
            "numPartitions": str(self.connections),
        }

    def _connection(self, spark: SparkSession) -> closing[JavaObject]:
        java = spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _swap(self, spark: SparkSession, staging_table: str, name: str) -> None:
        with self._connection(spark) as connection:
            exists = _has_table(connection, name)
            with _transaction(connection) as statement:
                if exists:
                    statement.executeUpdate(f"DROP TABLE {name}")
                statement.executeUpdate(
                    self._rename(staging_table, name.rpartition(".")[2])
                )

    def _rename(self, old_name: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"


def _fetch_scalar(statement: JavaObject, query: str) -> str:
    with closing(statement.executeQuery(query)) as result:
        return result.getString(1) if result.next() else ""


def _has_table(connection: JavaObject, name: str) -> bool:
    with closing(connection.createStatement()) as statement:
        try:
            return statement.execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False


@contextmanager
def _transaction(connection: JavaObject) -> Iterator[JavaObject]:
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as statement:
            yield statement
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


def _adapt_to_schema(rows: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Handle JSON-encoded arrays and columns that are missing from the source table.

    A database without array types may store a list as a JSON string. A missing column raises an error
    only in jobs that read it, so the marts can be built from a changelog without `loaded_at`.
    """
    source_types = {column.name: column.dataType for column in rows.schema}
    adapted_cols = {}
    for column in schema:
        if column.name not in source_types:
            adapted_cols[column.name] = raise_error(
                f"{table} has no column {column.name}"
            )
        elif isinstance(column.dataType, ArrayType) and isinstance(
            source_types[column.name], StringType
        ):
            adapted_cols[column.name] = from_json(column.name, column.dataType)
    return rows.withColumns(adapted_cols)
