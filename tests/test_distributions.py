"""Tests for exact percentiles and ranks against NumPy, covering the in-memory and distributed paths."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from leadline.operators.distributions import (
    Percentile,
    exact_percentiles,
    with_percentile_rank,
)
from leadline.operators.tuning import MAX_ROWS_IN_MEMORY
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

_random = Random(7)
GROUPS = {
    "large": [_random.lognormvariate(0, 3) - 1 for _ in range(3000)] + [None] * 50,
    "mostly equal": [0.0] * 900 + [_random.randrange(-20, 200) / 4 for _ in range(300)],
    None: [1.0, 2.0],
    "single": [-3.5, None],
    "no values": [None, None],
}
ROWS = [(name, value) for name, values in GROUPS.items() for value in values]


@pytest.mark.parametrize("in_memory", [1_000_000, 0])
def test_percentiles_are_exact(spark, set_conf, in_memory):
    set_conf(MAX_ROWS_IN_MEMORY.key, in_memory)
    df = make_df(spark, "name string, x double", ROWS).selectExpr(
        "*", "if(x > 0, -x, null) as y"
    )
    fractions = [0.0, 0.25, 0.5, 0.85, 1.0]
    percentiles = {f"x{n}": Percentile("x", f) for n, f in enumerate(fractions)} | {
        "y": Percentile("y")
    }

    def quantile(values, fraction):
        return float(np.quantile(values, fraction)) if values else None

    expected = []
    for name, values in GROUPS.items():
        xs = [value for value in values if value is not None]
        ys = [-value for value in xs if value > 0]
        expected.append(
            (
                name,
                len(values),
                *(quantile(xs, f) for f in fractions),
                quantile(ys, 0.5),
            )
        )
    assert_same_rows(
        collect_rows(exact_percentiles(df, ["name"], percentiles)), expected
    )


def test_percentile_rank_excludes_ties_and_is_null_for_empty_population(spark):
    probes = [("large", x) for x in GROUPS["large"][:40]]
    probes += [
        ("mostly equal", 0.0),
        ("mostly equal", 0.0),
        ("single", 9.0),
        ("no values", 1.0),
    ]

    def expected_rank(name, probe):
        values = [value for value in GROUPS[name] if value is not None]
        return sum(value < probe for value in values) / len(values) if values else None

    probes_df, population_df = (
        make_df(spark, "name string, x double", rows) for rows in (probes, ROWS)
    )
    ranked_df = with_percentile_rank(probes_df, population_df, ["name"], "x", "share")
    assert_same_rows(
        collect_rows(ranked_df), [(*probe, expected_rank(*probe)) for probe in probes]
    )
