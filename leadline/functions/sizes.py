"""Story points from T-shirt size labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from leadline.settings import Settings


def size_points(settings: Settings) -> Column:
    """Return the story points of the largest size in `labels`, or null for an unsized issue.

    A size must match an entire label in all uppercase or all lowercase, so `Xl` does not match.
    """
    sizes_desc = sorted(settings.size_points.items(), key=lambda item: -item[1])
    cases = (
        f"when array_contains(labels, {_sql_string_literal(label)}) then {points:d}"
        for size, points in sizes_desc
        for label in (size.upper(), size.lower())
    )
    return expr(f"case {' '.join(cases)} end")


def points_or_zero(settings: Settings) -> Column:
    """Return story points for use in sums, with 0 for an unsized issue."""
    return coalesce(size_points(settings), lit(0))


def _sql_string_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
