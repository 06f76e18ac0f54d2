"""Encode texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import os
from array import array
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadline.llm.arrays import binary_array, distinct, find, concat_ranges, group_sums
from leadline.llm.text import WordSpans

_MAX_REMEMBERED_IDS = 8_000_000
_WORDS_PER_CALL = 256
_WHITESPACE_TEST_TEXT = " It's  a\ttest,\n\nof 12 3\r\nspaces\x0band\x0cmore "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case each word is
    encoded once and cached, up to a fixed number of ids, which is several times faster and gives the
    same ids. A full cache evicts its newest entries, since frequent words tend to be seen early.
    When the encoder is wrapped in a `CachedBroadcast`, each worker reuses the cache across tasks.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = 1 + max(
            Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._hashes = np.empty(0, np.uint64)
        # For each hash: the end offset of its ids in `_stored` (high 32 bits) and their count (low 32 bits).
        self._spans = np.empty(0, np.int64)
        self._stored = array("I")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._drops_white_space:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
                [len(text_ids) for text_ids in ids]
            )
        if len(self._stored) > _MAX_REMEMBERED_IDS:
            self._forget_beyond(_MAX_REMEMBERED_IDS * 3 // 4)
        words = WordSpans.of(texts)
        hashes, codes = distinct(words.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        is_uncached = find(self._hashes, hashes) < 0
        starts = words.starts[word_indices[is_uncached]]
        lengths = words.lengths[word_indices[is_uncached]]
        uncached_words = binary_array(
            words.data[concat_ranges(starts, lengths)], lengths
        ).to_pylist()
        self._remember(
            hashes[is_uncached],
            [word.decode(errors="replace") for word in uncached_words],
        )

        spans = self._spans[find(self._hashes, hashes)][codes]
        ends, counts = spans >> 32, spans & 0xFFFFFFFF
        return np.asarray(self._stored)[
            concat_ranges(ends - counts, counts)
        ], group_sums(counts, words.per_text())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._ids(_WHITESPACE_TEST_TEXT) == list(
            chain.from_iterable(map(self._ids, _WHITESPACE_TEST_TEXT.split()))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_beyond(self, size: int) -> None:
        keep_mask = self._spans >> 32 <= size
        self._hashes, self._spans = self._hashes[keep_mask], self._spans[keep_mask]
        del self._stored[size:]

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(counts, start + np.array(encoded.word_ids, np.int64), 1)
        spans = (len(self._stored) + np.cumsum(counts)) << 32 | counts
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._spans = np.insert(self._spans, insert_positions, spans)
        self._stored.fromlist(ids)
