"""Test line deduplication against a brute-force comparison of each line with every earlier line."""

from __future__ import annotations

import random

import pytest

from leadline.llm import line_dedup, queries
from leadline.llm.buckets import SLICE_ROWS
from leadline.llm.line_dedup import remove_repeated_lines
from leadline.llm.sets import confirmed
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


def assert_matches_brute_force(result, docs: list[Doc], percent: int = 80) -> int:
    """Assert that the result matches brute-force Jaccard deduplication; return the number of removed lines."""
    word_sets = {
        (doc.doc_id, line_index): set(split_words(line, lower=True))
        for doc in docs
        for line_index, line in enumerate((doc.text or "").split("\n"))
        if doc.doc_id is not None and split_words(line)
    }

    def matches_earlier_line(key: tuple, other_key: tuple) -> bool:
        overlap = other_key < key and len(word_sets[key] & word_sets[other_key])
        return 100 * overlap >= percent * (
            len(word_sets[key]) + len(word_sets[other_key]) - overlap
        )

    removed_keys = {
        key
        for key in word_sets
        if any(matches_earlier_line(key, other_key) for other_key in word_sets)
    }
    expected = []
    for doc in docs:
        lines = [] if doc.text is None else doc.text.split("\n")
        retained_lines = [
            line
            for line_index, line in enumerate(lines)
            if (doc.doc_id, line_index) not in removed_keys
        ]
        expected.append(
            (
                doc.doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                doc.text and "\n".join(retained_lines),
            )
        )
    result = result.toArrow()
    assert_same_rows(
        collect_rows(result, "doc_id", "n_lines", "n_removed", "text"), expected
    )
    for doc_id, matches in collect_rows(result, "doc_id", "removed"):
        assert all(
            matches_earlier_line(
                (doc_id, m["line"]), (m["match_doc_id"], m["match_line"])
            )
            for m in matches
        )
    return len(removed_keys)


def lines_to_docs(lines: list[str]) -> list[Doc]:
    random.Random(0).shuffle(lines)
    return [
        Doc(start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]


def test_matches_brute_force_near_threshold_and_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    lines = ["", " ", "", "a b c d", "D c b a a e", "a b c f"]
    for size in (*range(1, 30), 45, 63, 64, 81, 90, 162, 400, 1800):
        line = " ".join(f"w{word_id}" for word_id in rng.sample(range(4000), size))
        lines += [
            line,
            line.upper(),
            *(replace_random_words(rng, line, size // 9 + extra) for extra in (0, 1)),
        ]
        lines += [" ".join(line.split()[size // 5 + extra :]) for extra in (0, 1)]
    docs = lines_to_docs(lines) + make_edge_case_docs()
    result = queries.deduplicated_lines(
        spark, write_corpus(spark, tmp_path, documents=docs)
    )
    assert 80 < assert_matches_brute_force(result, docs) < len(lines) - 40


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_finds_all_matches_in_skewed_buckets(spark, set_conf, percent):
    set_conf(SLICE_ROWS.key, 2)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)
    lines = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(2, 12))) for _ in range(500)
    ]
    lines += [" ".join(map(str, rng.sample(range(400), 335))) for _ in range(60)]
    lines += [replace_random_words(rng, line, 37) for line in lines[-10:]]
    docs = lines_to_docs(lines)
    assert assert_matches_brute_force(
        remove_repeated_lines(make_df(spark, docs), percent), docs, percent
    )


def test_removes_line_whose_only_match_was_also_removed(spark):
    docs = [Doc(1, "a b c d"), Doc(2, "a b c d e\nkept"), Doc(3, "first\nb c d e\n")]
    result = remove_repeated_lines(make_df(spark, docs))
    assert sorted(collect_rows(result, "doc_id", "text")) == [
        (1, "a b c d"),
        (2, "kept"),
        (3, "first\n"),
    ]


def test_word_frequencies_count_all_occurrences(spark):
    docs_df = make_df(
        spark,
        [Doc(doc_id, "The the rare" if doc_id else "the once") for doc_id in range(50)],
    )
    counts = line_dedup._count_corpus_words(docs_df)
    assert sorted(counts[counts > 0]) == [1, 49, 99]


def test_candidate_pairs_are_bounded_for_many_near_duplicates(
    spark, set_conf, monkeypatch
):
    pair_counts = []

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return confirmed(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "confirmed", spy_confirmed)
    set_conf(SLICE_ROWS.key, 32)
    template = generate_text(random.Random(3), 14)
    docs = [Doc(doc_id, f"{template} {doc_id}\nsame in all") for doc_id in range(4000)]
    result = remove_repeated_lines(make_df(spark, docs)).where("text != ''")
    assert collect_rows(result, "doc_id", "text") == [docs[0][:2]]
    assert sum(pair_counts) < 10 * len(docs)


@pytest.mark.parametrize(
    "docs", [[], [Doc(1, None), Doc(2, "\n"), Doc(3, "\n")]], ids=["empty", "wordless"]
)
def test_handles_input_without_words(spark, docs):
    assert not assert_matches_brute_force(
        remove_repeated_lines(make_df(spark, docs)), docs
    )
