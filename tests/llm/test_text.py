"""Tests for the vectorised word and set kernels against pure-Python references."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import arrays
from leadline.llm.sets import HashSets
from leadline.llm.text import WordSpans, iter_chunks
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\x0b\x0c\r\x00\x1c\xa0abAÄ😀", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.of(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    hashes = spans.hashes().tolist()
    assert spans.per_text().tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_every_character_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(WordSpans.of(pa.array([" ".join(words)])).hashes())) == len(words)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_sets_match_reference_and_bitmaps_bound_their_difference(
    texts, shingle_size
):
    word_lists = [split_words(text, lower=True) for text in texts]
    expected = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
            if w
        }
        for w in word_lists
    ]
    hash_sets = HashSets.of_shingles(pa.array(texts), shingle_size)
    actual = [set(hashes) for hashes in hash_sets]
    bitmaps = hash_sets.parities(2).view(np.uint64)
    for index, shingles in enumerate(expected):
        assert (len(actual[index]), len(actual[index] & actual[0])) == (
            len(shingles),
            len(shingles & expected[0]),
        )
        assert np.bitwise_count(bitmaps[index] ^ bitmaps[0]).sum() <= len(
            shingles ^ expected[0]
        )


def test_chunking_preserves_rows_and_order():
    texts = ["a" * size for size in (0, 500, 5000, 0, 10, 900, 900)]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], size=1000))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_preaggregation_preserves_counts_on_buffer_overflow(monkeypatch):
    monkeypatch.setattr(arrays, "_TALLY_ROWS", 20)
    keys = np.random.default_rng(0).integers(30, size=(12, 8))
    totals = Counter()
    for batch in arrays.preaggregate_counts(
        pa.record_batch({"key": row, "count": np.ones_like(row)}) for row in keys
    ):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(keys.ravel().tolist())
