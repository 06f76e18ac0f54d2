"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of a text or a language. The out-of-place distance sums the
differences between each n-gram's rank in the text and in the language, using the language profile's
length as the penalty for a missing n-gram. The language with the smallest distance is predicted.

N-grams are extracted from lower-cased, space-padded runs of letters and identified by a hash, which
also breaks frequency ties. Training counts n-grams across all texts without shuffling the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, isnull, sort_array, struct

from leadline.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    invert_permutation,
    concat_ranges,
    runs,
    preaggregate_counts,
)
from leadline.llm.text import iter_chunks, text_or_empty, with_computed_columns
from leadline.operators.joins import broadcast_if_small
from leadline.sources.workspace import Workspace

UNDETERMINED = "und"

_NGRAM_BITS = 46
_MAX_PROFILE_ROWS = 2_000_000
_BINS_PER_NGRAM = 4
_COUNT_TIERS = 16
# Text chunk size, chosen so that the working arrays fit in the CPU cache.
_PROFILED_BYTES = 1 << 16
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class ProfileConfig:
    """Maximum n-gram length, and the number of n-grams per language profile and per text profile."""

    longest: int = 4
    language_grams: int = 2000
    text_grams: int = 400


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of all languages, as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    profiling: ProfileConfig
    names: list[str]
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's nearest language and its score, `1 - distance / maximum possible distance`."""
        chunks = iter_chunks([pa.record_batch({"text": texts})], _PROFILED_BYTES)
        predictions, scores = map(
            np.concatenate, zip(*(self._nearest(chunk["text"]) for chunk in chunks))
        )
        return pa.array([*self.names, UNDETERMINED]).take(predictions), scores

    @cached_property
    def _rows_by_gram(self) -> tuple[np.ndarray, ...]:
        starts, sizes = runs(self.grams)
        return self.grams[starts], starts, sizes

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_ids, grams, ranks = build_text_profiles(texts, self.profiling)
        vocabulary, starts, sizes = self._rows_by_gram
        vocab_indices = find(vocabulary, grams)
        matched = np.flatnonzero(vocab_indices >= 0)
        rows = concat_ranges(
            starts[vocab_indices[matched]], sizes[vocab_indices[matched]]
        )
        matched = np.repeat(matched, sizes[vocab_indices[matched]])

        penalty = self.profiling.language_grams
        num_languages = max(len(self.names), 1)
        rank_diffs = np.abs(ranks[matched] - self.ranks[rows])
        flat_indices = text_ids[matched] * num_languages + self.languages[rows]
        similarity = np.bincount(
            flat_indices,
            np.maximum(penalty - rank_diffs, 0),
            len(texts) * num_languages,
        ).reshape(-1, num_languages)
        max_distance = penalty * np.bincount(text_ids, minlength=len(texts))
        predictions = np.where(
            max_distance > 0, similarity.argmax(axis=1), len(self.names)
        )
        return predictions, similarity.max(axis=1) / np.maximum(max_distance, 1)


def train_language_profiles(
    docs: DataFrame, config: ProfileConfig = ProfileConfig()
) -> LanguageProfiles:
    """Build a profile for each `lang` value from all of its texts. Rows with a null `lang` are skipped."""
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    count_partition = partial(_count_ngrams_by_language, config.longest)
    counts = labelled.mapInArrow(count_partition, "lang string, gram long, count long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    with Workspace(docs.sparkSession, "language-profiles") as workspace:
        counts = workspace.save("counts", counts).rows
        candidates = (
            _select_top_ngram_candidates(counts, config.language_grams)
            .limit(_MAX_PROFILE_ROWS + 1)
            .toArrow()
        )
    if candidates.num_rows > _MAX_PROFILE_ROWS:
        raise ValueError(
            "too many languages to broadcast profiles of this length; shorten language_grams"
        )

    names, languages = np.unique(candidates["lang"].to_numpy(), return_inverse=True)
    grams = candidates["gram"].to_numpy()
    order = np.lexsort((grams, -candidates["count"].to_numpy(), languages))
    ranks = concat_ranges(0, np.bincount(languages))[invert_permutation(order)]
    selected = np.argsort(grams)
    selected = selected[ranks[selected] < config.language_grams]
    return LanguageProfiles(
        config, names.tolist(), grams[selected], languages[selected], ranks[selected]
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, replacing any existing columns with those names.

    Only `text` is read, and it is never truncated; nulls in other columns and duplicate rows have no effect.
    A text that is null or has no letters gets `und` and a score of 0, as does every text if `profiles` has
    no languages. Ties are broken by language name, ascending. Empty input returns an empty result.
    """
    return with_computed_columns(
        docs, profiles.nearest, "lang_pred string, score double"
    )


def build_text_profiles(
    texts: pa.Array, config: ProfileConfig
) -> tuple[np.ndarray, ...]:
    """Return each text's top n-grams as arrays of text index, n-gram and zero-based rank, sorted by n-gram."""
    text_ids, grams, counts = count_ngrams(texts, np.arange(len(texts)), config.longest)
    # Skip ranking a count tier if higher counts already fill the text's profile.
    tiers = text_ids * _COUNT_TIERS + np.maximum(_COUNT_TIERS - counts, 0)
    tier_sizes = np.bincount(tiers, minlength=len(texts) * _COUNT_TIERS).reshape(
        -1, _COUNT_TIERS
    )
    rows = np.flatnonzero(
        (tier_sizes.cumsum(axis=1) - tier_sizes < config.text_grams).take(tiers)
    )
    rows = rows[np.argsort(grams[rows])]
    text_ids, grams = text_ids[rows], grams[rows]
    order = np.argsort((text_ids << _NGRAM_BITS) - counts[rows], kind="stable")
    ranks = concat_ranges(0, np.bincount(text_ids))[invert_permutation(order)]
    selected = np.flatnonzero(ranks < config.text_grams)
    return text_ids[selected], grams[selected], ranks[selected]


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, ...]:
    """Count n-grams per group, given each text's group ID. Return arrays of group ID, n-gram and count.

    Only the maximum-length windows are sorted. Shorter n-grams are their prefixes, so equal ones end up
    contiguous too, and each n-gram is hashed once per group regardless of how often it occurs.
    """
    alphabet, codes, lengths = _encode_texts(texts)
    windows, offsets = _sorted_windows(
        np.repeat(group_ids.astype(np.int64), lengths), codes, longest
    )
    is_run_start = np.diff(windows[0], prepend=-1) != 0
    hashes = np.zeros(np.count_nonzero(is_run_start), np.uint64)
    can_extend = np.ones(len(hashes), bool)
    has_letter = np.zeros(len(hashes), bool)
    results = []
    for length, column in enumerate(windows[1:], 1):
        is_prefix_start = is_run_start
        is_run_start = is_run_start.copy()
        is_run_start[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(is_run_start)
        prefix_ids = np.cumsum(is_prefix_start.take(starts)) - 1
        last_codes = column.take(starts)
        hashes = (
            (hashes ^ hashes >> np.uint64(32)).take(prefix_ids)
            + alphabet.take(last_codes)
        ) * GOLDEN_RATIO_64
        # An n-gram may start or end with a space, but must contain at least one letter.
        has_letter = (last_codes > 0) | has_letter.take(prefix_ids)
        inside_word = can_extend.take(prefix_ids)
        can_extend = inside_word if length == 1 else inside_word & (last_codes > 0)
        valid = np.flatnonzero(inside_word & has_letter)
        counts = np.diff(offsets.take(starts), append=len(codes)).take(valid)
        grams = hashes.take(valid) >> np.uint64(64 - _NGRAM_BITS)
        results.append(
            (windows[0].take(starts.take(valid)), grams.view(np.int64), counts)
        )
    return tuple(map(np.concatenate, zip(*results)))


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the alphabet (space at index 0), the padded texts as indices into it, and their lengths."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in encoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    char_counts = np.bincount(code_points)
    letters = [
        code_point
        for code_point in np.flatnonzero(char_counts).tolist()
        if chr(code_point).isalpha()
    ]
    lookup = np.zeros(len(char_counts), np.min_scalar_type(len(letters)))
    lookup[letters] = np.arange(1, len(letters) + 1)
    return (
        np.array([_SPACE_CODE_POINT, *letters], np.uint64),
        lookup.take(code_points),
        [len(text) for text in padded],
    )


def _sorted_windows(
    group_ids: np.ndarray, codes: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct (group ID, `width` codes) windows and their offsets before deduplication."""
    padded = np.concatenate([codes, np.zeros(width, codes.dtype)])
    columns = [padded[offset : offset + len(codes)] for offset in range(width)]
    code_bits = int(codes.max()).bit_length()
    key_bits = int(group_ids.max()).bit_length() + width * code_bits
    if key_bits > 63:
        order = np.lexsort([*reversed(columns), group_ids])
        columns = [column[order] for column in (group_ids, *columns)]
        starts, _ = runs(*columns)
        return [column[starts] for column in columns], starts
    keys = group_ids.astype(np.uint32 if key_bits < 32 else np.uint64)
    for column in columns:
        keys <<= code_bits
        keys |= column
    keys.sort()
    starts, _ = runs(keys)
    keys = keys.take(starts)
    columns = [
        (keys >> i * code_bits).astype(codes.dtype) & (2**code_bits - 1)
        for i in reversed(range(width))
    ]
    return [(keys >> width * code_bits).astype(np.int64), *columns], starts


def _select_top_ngram_candidates(counts: DataFrame, top_k: int) -> DataFrame:
    """Return a small superset of each language's `top_k` n-grams, without ranking them all in one task.

    N-grams are hashed into bins and the most frequent one in each bin is taken. Any n-gram that ranks
    below `top_k` of these bin maxima cannot be in the profile.
    """
    sort_key = struct((-col("count")).alias("rarity"), "gram")
    bins = counts.groupBy("lang", col("gram") % (_BINS_PER_NGRAM * top_k))
    top_per_bin = bins.agg(F.min(sort_key).alias("leader")).groupBy("lang")
    thresholds = top_per_bin.agg(
        get(sort_array(collect_list("leader")), top_k - 1).alias("bar")
    )
    return counts.join(broadcast_if_small(thresholds), "lang").where(
        isnull("bar") | (sort_key <= col("bar"))
    )


def _count_ngrams_by_language(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        languages = chunk["lang"].dictionary_encode()
        language_ids, grams, counts = count_ngrams(
            chunk["text"], languages.indices.to_numpy(), longest
        )
        return pa.record_batch(
            {
                "lang": languages.dictionary.take(language_ids),
                "gram": grams,
                "count": counts,
            }
        )

    return preaggregate_counts(map(count_chunk, iter_chunks(batches)))
