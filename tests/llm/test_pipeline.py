"""Per-stage and end-to-end tests for the corpus pipeline. The duplicates and low-quality texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from leadline.llm import stages
from leadline.sources.files import glob_paths
from leadline.sources.workspace import shared_folder
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    Doc,
    replace_random_words,
    make_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        Doc(n, generate_text(rng, 200, lang), lang, "abc"[n % 3])
        for n, lang in enumerate(["ka", "lu"] * 75)
    ]
    unique_text = generate_text(rng, 60)
    dirty_docs = [
        Doc(200, "12345 !!!", source="a"),
        Doc(201, "αβγ δεζ ηθι", None, "a"),
        Doc(202, generate_text(rng, 100, "lu"), None, "a"),
        Doc(203, clean_docs[0].text, source="a"),
        Doc(
            204,
            f"{replace_random_words(rng, clean_docs[2].text.splitlines()[3], 1)}\n{unique_text}",
            source="a",
        ),
        # Line breaks are removed, so line-level deduplication finds no match for this document.
        Doc(
            205,
            replace_random_words(rng, " ".join(clean_docs[4].text.split()), 2),
            source="a",
        ),
    ]
    folder = write_corpus(spark, tmp_path, documents=clean_docs + dirty_docs)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs)
    identified, cleaned, deduplicated, mixed = (
        collect_rows(result, *Doc._fields) for result in results[:4]
    )

    lang_filled_doc = dirty_docs[2]._replace(lang="lu")
    trimmed_doc = dirty_docs[4]._replace(text=unique_text, n_chars=len(unique_text))
    assert_same_rows(identified, [*clean_docs, lang_filled_doc, *dirty_docs[3:]])
    assert_same_rows(
        cleaned, [*clean_docs, lang_filled_doc, trimmed_doc, dirty_docs[5]]
    )
    assert_same_rows(deduplicated, [*clean_docs, lang_filled_doc, trimmed_doc])
    assert set(mixed) <= set(deduplicated)
    assert Counter(row[3] for row in mixed) == pytest.approx(
        {"a": 95, "b": 38, "c": 19}, abs=10
    )
    assert Counter(collect_rows(docs.where("start = 0"), "doc_id")) == Counter(
        row[:1] for row in mixed
    )

    tables_before = set(glob_paths(spark, shared_folder(spark), "leadline/*/*"))
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, folder)), collect_rows(docs)
    )
    assert (
        len(
            set(glob_paths(spark, shared_folder(spark), "leadline/*/*")) - tables_before
        )
        == 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_all_columns_of_edge_case_rows(spark, name, stage):
    docs = with_conflicting_columns(make_df(spark, make_edge_case_docs()))
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    rows = collect_rows(result)
    assert {row[len(Doc._fields) :] for row in rows} == {
        ("clash",) * len(CONFLICTING_COLUMN_NAMES)
    }
    id_counts = Counter(row[0] for row in rows)
    assert (
        id_counts[None]
        and id_counts[2**62]
        and id_counts[-10_000] == (1 if name == "near_dedup" else 2)
    )


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    rng = random.Random(2)
    first, second, third = (generate_text(rng, 80) for _ in range(3))
    expected = [
        Doc(1, first),
        Doc(3, second),
        Doc(3, third),
        Doc(4, None),
        Doc(None, first),
    ]
    docs = make_df(
        spark, [*expected, *[Doc(1, first), Doc(2, first), Doc(4, None)] * 50]
    )
    assert_same_rows(
        collect_rows(stages.drop_near_duplicates(spark, docs, "")), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_stage_leaves_only_its_decision_table_in_workspace(spark, name, stage):
    def list_tables() -> set[str]:
        return set(glob_paths(spark, shared_folder(spark), "leadline/*/*"))

    tables_before = list_tables()
    assert not stage(
        spark, make_df(spark, [Doc(1, "some words"), Doc(2, "some words")]), ""
    ).isEmpty()
    assert len(list_tables() - tables_before) == 1


@pytest.mark.parametrize(
    "docs", [[], [Doc(None, None, None, None)]], ids=["empty", "all null"]
)
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, docs):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=docs)
    ).isEmpty()
