"""Schema definitions for the tracker's source tables and the three data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leadline.settings import Workflow

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


_ISSUE_FIELDS = dict(
    id=LONG,
    key=TEXT,
    project_key=TEXT,
    issue_type=TEXT,
    status=TEXT,
    summary=TEXT,
    epic=TEXT,
    assignee_key=TEXT,
    reporter_key=TEXT,
    components=ArrayType(LONG),
    sprints=ArrayType(TEXT),
    labels=ArrayType(TEXT),
)

ISSUES_SCHEMA = build_schema(**_ISSUE_FIELDS, created=INSTANT, done=INSTANT)
CHANGELOG_SCHEMA = build_schema(
    issue_id=LONG,
    field_id=TEXT,
    from_string=TEXT,
    to_string=TEXT,
    created=INSTANT,
    loaded_at=INSTANT,
)
ISSUE_UPDATES_SCHEMA = build_schema(
    seq=LONG, op=TEXT, changed_at=INSTANT, **_ISSUE_FIELDS, created=TEXT, done=TEXT
)

TRACKER_SCHEMAS = {
    "issues": ISSUES_SCHEMA,
    "changelog": CHANGELOG_SCHEMA,
    "issue_updates": ISSUE_UPDATES_SCHEMA,
    "tracker_users": build_schema(key=TEXT, name=TEXT),
    "fail_list": build_schema(key=TEXT),
    "components": build_schema(id=LONG, name=TEXT),
    "component_teams": build_schema(component=TEXT, team=TEXT),
    "sprint_dates": build_schema(name=TEXT, start_dt=DATE, end_dt=DATE),
    "work_calendar": build_schema(
        dt=DATE, day_type=TEXT, start_week_dt=DATE, end_week_dt=DATE
    ),
}

MEDIAN_MART_SCHEMA = build_schema(
    team=TEXT, issue_type=TEXT, ct_days=DOUBLE, in_progress_days=DOUBLE, lt_days=DOUBLE
)
WORKLOAD_MART_SCHEMA = build_schema(
    year_created=TEXT,
    month_created=TEXT,
    load_type=TEXT,
    in_progress_days=DOUBLE,
    in_progress_days_month=DOUBLE,
    percentage=DOUBLE,
)


def build_detailed_mart_schema(workflow: Workflow) -> StructType:
    """Build the detailed mart schema, with a column for every tracked status, even unused ones."""
    return build_schema(
        key=TEXT,
        epic=TEXT,
        epic_name=TEXT,
        issue_type=TEXT,
        assignee=TEXT,
        reporter=TEXT,
        component=TEXT,
        status=TEXT,
        issue_created=DATE,
        done=DATE,
        sp=DOUBLE,
        team=TEXT,
        week_created=TEXT,
        month_created=TEXT,
        year_created=TEXT,
        year_week_created=TEXT,
        ct_days=DOUBLE,
        lt_days=DOUBLE,
        **dict.fromkeys(workflow.day_columns, DOUBLE),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, replacing NaN with null."""

    def build_cast_expr(field: StructField) -> str:
        cast_expr = f"cast(`{field.name}` as {field.dataType.simpleString()})"
        return f"nanvl({cast_expr}, null)" if field.dataType == DOUBLE else cast_expr

    return df.selectExpr(
        *(f"{build_cast_expr(field)} as `{field.name}`" for field in schema)
    )
