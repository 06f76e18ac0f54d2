"""Test source mixing against targets computed by hand or in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from leadline.llm import queries
from leadline.llm.mixing import MixtureConfig, mix_sources, source_targets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    make_df,
    make_edge_case_docs,
    uses_python_workers,
    split_words,
    write_corpus,
)


def compute_expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3.0 * sizes[source]
            )
    return targets


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    docs = [
        Doc(size, "w " * size, source=name)
        for name, size in [("a", 2), ("b", 10), ("c", 68)]
    ]
    # Of 80 words, a initially gets 50 and b 20. Capping a at 6 leaves 74; b's share of 49 is capped at 30.
    targets_df = source_targets(make_df(spark, docs), MixtureConfig((5, 2, 1)))
    assert_same_rows(
        collect_rows(targets_df, "source", "target"),
        [("a", 6.0), ("b", 30.0), ("c", 44.0)],
    )


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_handles_many_sources_with_skew_and_edge_cases(
    spark, set_conf, tmp_path, broadcast
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    sources = [
        None,
        "",
        "Z",
        "a",
        "é",
        "\uffff",
        "😀",
        *(f"s{i}" for i in range(60)),
        *["hot"] * 40,
    ]
    docs = [
        Doc(n, "w " * rng.randint(0, 30), source=rng.choice(sources))
        for n in range(3000)
    ]
    docs += [*make_edge_case_docs(), Doc(-1, None, source="wordless")]
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    targets = compute_expected_targets(sizes)

    result = queries.source_mix(spark, write_corpus(spark, tmp_path, documents=docs))
    rows = collect_rows(result, "doc_id", "size", "source_size", "target", "taken")
    expected = [
        (doc.doc_id, len(split_words(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in docs
    ]
    assert not uses_python_workers(result)
    assert_same_rows([row[:4] for row in rows], expected)
    for _, size, source_size, target, sampled_size in rows:
        assert sampled_size <= 3 * size
        assert not size or abs(sampled_size / size - target / source_size) < 1


def test_sample_approximates_targets_regardless_of_partitioning(spark):
    sources = ["a", "b", "b", None, "other"] * 2000
    docs_df = make_df(
        spark,
        [
            Doc(doc_id, "one two", source=source)
            for doc_id, source in enumerate(sources)
        ],
    )
    config = MixtureConfig({"a": 5, "b": 2, None: 3})
    mixed_rows = collect_rows(mix_sources(docs_df, config), "source", "doc_id", "copy")
    assert Counter(row[0] for row in mixed_rows) == pytest.approx(
        {"a": 5000, "b": 2000, None: 3000}, rel=0.05
    )
    assert len(set(mixed_rows)) == len(mixed_rows)
    assert_same_rows(
        collect_rows(
            mix_sources(docs_df.repartition(7), config), "source", "doc_id", "copy"
        ),
        mixed_rows,
    )


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    rng = random.Random(2)
    docs = [
        Doc(n, "w " * int(rng.lognormvariate(4, 1)), source=f"s{n % 20}")
        for n in range(1000)
    ]

    def max_relative_error(config: MixtureConfig) -> float:
        target_ratios = Counter()
        mixed_df = mix_sources(make_df(spark, docs), config)
        for source, size, target in collect_rows(mixed_df, "source", "size", "target"):
            target_ratios[source] += size / target
        assert len(target_ratios) == 20
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    assert (
        max_relative_error(queries.MIXTURE)
        < 0.06
        < 0.15
        < max_relative_error(MixtureConfig((5, 2, 1), trials=1))
    )


def test_handles_input_without_words(spark):
    assert mix_sources(make_df(spark, []), queries.MIXTURE).isEmpty()
    skipped_df = mix_sources(
        make_df(spark, [Doc(1, None)]), queries.MIXTURE, keep_skipped=True
    )
    assert collect_rows(skipped_df, "doc_id", "size", "target", "copy") == [
        (1, 0, 0.0, None)
    ]
