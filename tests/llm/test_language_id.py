"""Test language identification against a plain-Python out-of-place distance and on held-out texts."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter
from functools import cache
from itertools import cycle

import pyarrow as pa
import pytest

from leadline.llm import queries
from leadline.llm.arrays import GOLDEN_RATIO_64
from leadline.llm.language_id import (
    ProfileConfig,
    identify_languages,
    train_language_profiles,
    build_text_profiles,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    Doc,
    make_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def make_labelled_docs(count: int) -> list[Doc]:
    rng = random.Random(1)
    id_lang_pairs = zip(range(count), cycle(SYLLABLES))
    return [
        Doc(doc_id, generate_text(rng, rng.randint(3, 90), lang), lang)
        for doc_id, lang in id_lang_pairs
    ]


@cache
def tie_break(gram: str) -> int:
    digest = 0
    for char in gram:
        digest = ((digest ^ digest >> 32) + ord(char)) * int(GOLDEN_RATIO_64) % 2**64
    return digest


def build_ngram_profile(text: str | None, size: int) -> dict[str, int]:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    padded = [f" {word} " for word in words]
    counts = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3, 4)
        for start in range(len(word) - n + 1)
    )
    ranked = sorted(
        counts.keys() - {" "}, key=lambda gram: (-counts[gram], tie_break(gram))
    )
    return {gram: rank for rank, gram in enumerate(ranked[:size])}


def test_scores_match_out_of_place_distance(spark):
    docs = make_labelled_docs(60) + make_edge_case_docs()
    lang_profiles = {
        lang: build_ngram_profile(
            " ".join(d.text or "" for d in docs if d.lang == lang), 150
        )
        for lang in SYLLABLES
    }
    expected = []
    for doc in docs:
        doc_profile = build_ngram_profile(doc.text, 40)
        distance, lang = min(
            (
                sum(
                    abs(rank - ranks[gram]) if gram in ranks else 150
                    for gram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in lang_profiles.items()
        )
        prediction = (
            (lang, 1 - distance / (150 * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )
        expected.append((doc.doc_id, *prediction))
    docs_df = with_conflicting_columns(make_df(spark, docs))
    result = identify_languages(
        docs_df,
        train_language_profiles(
            docs_df, ProfileConfig(language_grams=150, text_grams=40)
        ),
    )
    assert_same_rows(collect_rows(result, "doc_id", "lang_pred", "score"), expected)


def test_identifies_held_out_texts_without_label_leakage(spark, tmp_path):
    docs = make_labelled_docs(300)
    held_out_ids = {
        doc.doc_id for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 4 == 2
    }
    masked_docs = [
        doc._replace(lang="wrong") if doc.doc_id in held_out_ids else doc
        for doc in docs
    ]
    result = queries.languages(
        spark, write_corpus(spark, tmp_path, documents=masked_docs)
    )
    expected = [(doc.doc_id, doc.doc_id in held_out_ids, doc.lang) for doc in docs]
    assert_same_rows(collect_rows(result, "doc_id", "held_out", "lang_pred"), expected)


def test_prediction_uses_full_text_not_prefix(spark):
    rng = random.Random(2)
    mixed_df = make_df(
        spark,
        [
            Doc(
                1,
                f"{generate_text(rng, 2000, 'ka')} {generate_text(rng, 20_000, 'lu')}",
            )
        ],
    )
    profiles = train_language_profiles(make_df(spark, make_labelled_docs(60)))
    assert identify_languages(mixed_df, profiles).first().lang_pred == "lu"


def test_handles_unlabelled_and_empty_input(spark):
    unlabelled_df = make_df(spark, [Doc(1, "some words", None)])
    profiles = train_language_profiles(unlabelled_df)
    assert collect_rows(
        identify_languages(unlabelled_df, profiles), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_languages(
        make_df(spark, []), train_language_profiles(make_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("letters", [1, 100, 255, 300, 40_000])
def test_profiles_match_reference_for_any_alphabet_size(letters):
    rng = random.Random(3)
    alphabet = [chr(0x20000 + offset) for offset in range(letters)]
    texts = [
        "".join(rng.choices([*alphabet[-5:], " "], k=length)) for length in (90, 9000)
    ]
    texts += ["", "".join(alphabet), " 1 "]
    actual = zip(
        *(
            column.tolist()
            for column in build_text_profiles(
                pa.array(texts), ProfileConfig(text_grams=60)
            )
        )
    )
    profiles = enumerate(build_ngram_profile(text, 60) for text in texts)
    expected = [
        (n, tie_break(gram) >> 18, rank)
        for n, profile in profiles
        for gram, rank in profile.items()
    ]
    assert sorted(actual) == sorted(expected)


def test_peak_memory_is_bounded_for_one_megabyte_of_text(spark):
    profiles = train_language_profiles(make_df(spark, make_labelled_docs(60)))
    rng = random.Random(4)
    texts = pa.array([generate_text(rng, 500, "lu") for _ in range(400)])
    tracemalloc.start()
    try:
        languages, _ = profiles.nearest(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert set(languages.to_pylist()) == {"lu"}
    assert peak_bytes < 20e6
