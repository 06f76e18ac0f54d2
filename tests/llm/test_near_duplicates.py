"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from leadline.llm import near_duplicates, queries
from leadline.llm.buckets import SLICE_ROWS
from leadline.llm.near_duplicates import MinMaxHash, find_near_duplicates
from leadline.llm.sets import HashSets, confirmed
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    replace_random_words,
    make_df,
    make_edge_case_docs,
    generate_text,
    split_words,
    write_corpus,
)


def brute_force_clusters(docs: list[Doc], shingle_size: int) -> list[tuple]:
    docs = [doc for doc in docs if doc.doc_id is not None]
    words_by_doc = {doc.doc_id: split_words(doc.text, lower=True) for doc in docs}
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for doc_id, words in words_by_doc.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, *_ in docs
    ]


def texts_to_docs(texts: list[str]) -> list[Doc]:
    random.Random(0).shuffle(texts)
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def test_clusters_duplicates_chains_borderline_pairs_and_edge_cases(spark, tmp_path):
    rng, texts = random.Random(1), []
    for _ in range(30):
        original = generate_text(rng, rng.randint(5, 300))
        texts += [
            original,
            original.upper(),
            *(replace_random_words(rng, original, n) for n in (1, 2, 4, 6, 9)),
        ]
    chain = split_words(generate_text(rng, 400))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a b c",
        "a b",
        "a\tb\nc",
    ]
    docs = texts_to_docs(texts) + make_edge_case_docs()
    result = queries.near_duplicate_groups(
        spark, write_corpus(spark, tmp_path, documents=docs)
    )
    assert result.dtypes == [
        *((name, "bigint") for name in ("doc_id", "n_shingles", "component_id")),
        ("kept", "boolean"),
    ]
    assert_same_rows(collect_rows(result), brute_force_clusters(docs, 4))


def test_finds_all_matches_in_skewed_buckets_of_near_threshold_documents(
    spark, set_conf
):
    set_conf(SLICE_ROWS.key, 4)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)
    # These documents are too long for the bitmap filter to prune any pair, so the full sets must be compared.
    passage = generate_text(rng, 4000)
    texts = [f"{passage} {generate_text(rng, 600, 'lu')}" for _ in range(40)]
    docs = texts_to_docs(
        texts + [replace_random_words(rng, text, 95) for text in texts[:8]]
    )
    expected = brute_force_clusters(docs, 5)
    assert sum(kept for *_, kept in expected) == 40
    assert_same_rows(collect_rows(find_near_duplicates(make_df(spark, docs))), expected)


def test_large_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed", confirmed_spy)
    rng = random.Random(3)
    original = generate_text(rng, 150)
    docs = texts_to_docs(
        [replace_random_words(rng, original, 1) for _ in range(1500)]
        + [original] * 1500
    )
    assert set(
        collect_rows(find_near_duplicates(make_df(spark, docs)), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) < 3 * 1500


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    # Each pair shares two of four distinct words, so its Jaccard similarity is 0.5.
    texts = [f"{n}a {n}b {n}{suffix}" for n in range(3000) for suffix in "cd"]
    signatures = MinMaxHash().signatures(HashSets.of_shingles(pa.array(texts), 1))
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert signatures.shape[1] == 2 * MinMaxHash().permutations
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.25 / signatures.shape[1]


@pytest.mark.parametrize(
    "docs", [[], [Doc(1, None), Doc(2, " "), Doc(3, " ")]], ids=["empty", "wordless"]
)
def test_handles_empty_table_and_blank_documents(spark, docs):
    assert_same_rows(
        collect_rows(find_near_duplicates(make_df(spark, docs))),
        brute_force_clusters(docs, 5),
    )
