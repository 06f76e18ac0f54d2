"""Line-level near-deduplication across a corpus, using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). Each line is represented as a set of words, sorted by
ascending corpus frequency. Similar sets must share a word in their prefixes, so only the prefixes are
shuffled. Candidate pairs go through length, positional and bitmap filters, none of which produces
false negatives, and are then verified against the full sets.

Long lines share a rare word with many other lines and saturate their bitmaps. To compensate, their
prefixes are extended, and each extra word raises the required overlap by one (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    first,
    get,
    inline,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from leadline.llm.arrays import (
    binary_array,
    get_byte_buffers,
    distinct,
    invert_permutation,
    list_array,
    group_offsets,
    group_indices,
    concat_ranges,
    runs,
)
from leadline.llm.buckets import SLICE_ROWS, Entries, probe, iter_probe_limits, search
from leadline.llm.sets import FINGERPRINT_COLUMNS, HashSets, confirmed
from leadline.llm.text import WordSpans, iter_chunks, bind_once, select_id_and_text
from leadline.operators.joins import prepare_for_skew_join, look_up, prefilter_by_keys
from leadline.sources.workspace import Workspace, leaves_only_result

# Number of hash slots for word counts. The join is exact under any global word order, so a hash
# collision with a more frequent word only adds a few candidates.
_COUNT_SLOTS = 1 << 21
_SLOTS_PER_BLOCK = 256
# The first pass has to estimate bucket sizes from word counts, and most occurrences are not in a prefix.
_OCCURRENCES_PER_ENTRY = 16
_WORDS_PER_EXTRA_OVERLAP = 64

_LINE_ID_COLUMNS = ["doc_id", "line"]
_MATCH_COLUMNS = ["match_doc_id", "match_line"]
_FILTER_COLUMNS = ["size", "parity_a", "parity_b"]
_LINES_SCHEMA = (
    "doc_id long, line int, size int, parity_a long, parity_b long, print_a long, print_b long,"
    " prefix binary, slices binary"
)
_ENTRY_DTYPE = np.dtype(
    [
        *((name, "<i8") for name in ("doc_id", "parity_a", "parity_b")),
        *((name, "<i4") for name in ("key", "line", "size", "position", "slices")),
        ("probing", "?"),
    ]
)
_PASSTHROUGH_COLUMNS = [*_LINE_ID_COLUMNS, *_FILTER_COLUMNS, "position", "key"]
_PROBE_SCHEMA = (
    "doc_id long, line int, size int, parity_a long, parity_b long, position int, key int, visit int,"
    " partners array<struct<match_doc_id long, match_line int, votes_needed int>>, unfinished boolean"
)
_REMOVALS_TYPE = "array<struct<line int, match_doc_id long, match_line int>>"


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove every line of `text` that is at least `percent` similar to an earlier line.

    Lines are split on line feeds, numbered from 0, and ordered by `doc_id` and then line number. An
    earlier line counts as a match even if it is removed too. Similarity is the Jaccard similarity of
    the ASCII-lowercased word sets. Adds or overwrites `n_lines`, `n_removed` and `removed`, which lists
    each removed `line` with the `match_doc_id` and `match_line` of an earlier match.

    Lines and texts are never truncated. Lines with no words are always kept. A null text stays null and
    has 0 lines. Rows with a null `doc_id` are excluded from matching and returned unchanged. Rows with
    the same `doc_id` are not ordered relative to each other and have the same line numbers removed.
    Empty input produces an empty result.
    """
    matches = find_repeated_lines(docs, percent)
    removals = matches.groupBy("doc_id").agg(
        sort_array(collect_set(struct("line", *_MATCH_COLUMNS))).alias("removed")
    )
    n_lines = 1 + octet_length("text") - octet_length(replace("text", lit("\n")))
    remaining_lines = _select_lines_by_number(
        array_except(sequence(lit(0), n_lines - 1), "removed.line")
    )
    cleaned_text = array_join(remaining_lines["text"], "\n")
    output_columns = {
        "text": when(col("removed").isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(n_lines, lit(0)).cast("long"),
        "n_removed": coalesce(array_size(array_distinct("removed.line")), lit(0)).cast(
            "long"
        ),
        "removed": coalesce("removed", array().cast(_REMOVALS_TYPE)),
    }
    return (
        docs.drop("removed")
        .join(prepare_for_skew_join(removals), "doc_id", "left")
        .withColumns(output_columns)
    )


@leaves_only_result
def find_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return the `doc_id`, `line` and an earlier match for each line that `remove_repeated_lines` removes."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie in 1..100, not {percent}")
    workspace = Workspace(docs.sparkSession, "line-dedup")
    texts = select_id_and_text(docs).where("doc_id is not null")
    word_counts = docs.sparkSession.sparkContext.broadcast(_count_corpus_words(texts))
    compute_signatures = partial(
        _compute_line_signatures,
        word_counts,
        percent,
        _OCCURRENCES_PER_ENTRY * SLICE_ROWS.of(docs),
    )
    lines = workspace.save(
        "lines", texts.mapInArrow(compute_signatures, _LINES_SCHEMA)
    ).rows

    # Deduplicate identical word sets: only the first occurrence enters the join, and the rest match it.
    line_id = struct(*_LINE_ID_COLUMNS)
    signature_aggs = (
        first(name).alias(name) for name in (*_FILTER_COLUMNS, "prefix", "slices")
    )
    unique_sets = lines.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(line_id).alias("first"), count("*").alias("copies"), *signature_aggs
    )
    unique_sets, metrics = workspace.save(
        "sets", unique_sets, prefix_bytes=F.sum(length("prefix"))
    )
    duplicate_sets = unique_sets.where("copies > 1").select(
        *FINGERPRINT_COLUMNS, "first"
    )
    exact_matches = look_up(
        lines.select(*_LINE_ID_COLUMNS, *FINGERPRINT_COLUMNS),
        duplicate_sets,
        *FINGERPRINT_COLUMNS,
        how="inner",
    )
    exact_matches = (
        exact_matches.where(line_id != col("first"))
        .select(*_LINE_ID_COLUMNS, "first.*")
        .toDF(*_LINE_ID_COLUMNS, *_MATCH_COLUMNS)
    )
    exact_matches = workspace.save("lines", exact_matches).rows

    entries = unique_sets.selectExpr(
        "first.*", *_FILTER_COLUMNS, "prefix as key", "slices", "true as probing"
    )
    n_entries = (metrics["prefix_bytes"] or 0) // _ENTRY_DTYPE["key"].itemsize
    return reduce(
        DataFrame.unionByName,
        _iter_matches(entries, n_entries, texts, percent, workspace),
        exact_matches,
    )


def _select_lines_by_number(line_numbers: Column) -> Column:
    """Return the given lines of `text` as an array of (`line`, `text`) structs."""

    def select_lines(lines: Column) -> Column:
        return transform(
            line_numbers, lambda n: struct(n.alias("line"), get(lines, n).alias("text"))
        )

    return bind_once(split("text", "\n"), select_lines)


def _count_corpus_words(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide word count per hash slot. Partial counts are shuffled in blocks of slots."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_counts = np.zeros(_COUNT_SLOTS, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(
                slot_counts,
                _hash_to_slots(WordSpans.of(pc.ascii_lower(chunk["text"])).hashes()),
                1,
            )
        yield _pack_count_blocks(slot_counts)

    schema = "block long, counts binary"
    partial_counts = (
        texts.select("text").mapInArrow(count_partition, schema).repartition("block")
    )
    total_counts = partial_counts.mapInArrow(
        lambda batches: iter([_pack_count_blocks(_merge_count_blocks(batches))]), schema
    )
    return _merge_count_blocks(total_counts.toArrow().to_batches())


def _pack_count_blocks(counts: np.ndarray) -> pa.RecordBatch:
    slots = np.flatnonzero(counts)
    block_starts, block_sizes = runs(slots // _SLOTS_PER_BLOCK)
    packed_counts = binary_array(
        np.column_stack([slots, counts[slots]]), 2 * block_sizes
    )
    return pa.record_batch(
        {"block": slots[block_starts] // _SLOTS_PER_BLOCK, "counts": packed_counts}
    )


def _merge_count_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(_COUNT_SLOTS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            *get_byte_buffers(batch["counts"])[0].view(np.int64).reshape(-1, 2).T,
        )
    return counts


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_COUNT_SLOTS - 1)


def _required_prefix_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the prefix overlap a pair needs, given its smaller set size. Every true match meets it."""
    return 1 + sizes * percent // (100 * _WORDS_PER_EXTRA_OVERLAP)


def _compute_line_signatures(
    counts: Broadcast, percent: int, slice_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        lines_per_text = lines.value_lengths().to_numpy()
        word_sets = _sort_words_by_frequency(
            WordSpans.of(lines.flatten()), counts.value
        )
        max_missing = word_sets.sizes * (100 - percent) // 100
        prefix_lengths = np.minimum(
            word_sets.sizes,
            max_missing + _required_prefix_overlap(word_sets.sizes, percent),
        )
        prefixes = word_sets.elements[
            concat_ranges(group_offsets(word_sets.sizes)[:-1], prefix_lengths)
        ]
        n_slices = 1 + counts.value[_hash_to_slots(prefixes)] // slice_words
        parities = word_sets.parities(2)
        signatures = {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), lines_per_text),
            "line": concat_ranges(0, lines_per_text).astype(np.int32),
            "size": word_sets.sizes.astype(np.int32),
            "parity_a": parities[:, 0],
            "parity_b": parities[:, 1],
            **word_sets.fingerprints(),
            "prefix": binary_array(
                prefixes.astype(_ENTRY_DTYPE["key"]), prefix_lengths
            ),
            "slices": binary_array(
                n_slices.astype(_ENTRY_DTYPE["slices"]), prefix_lengths
            ),
        }
        yield pa.record_batch(signatures).filter(word_sets.sizes > 0)


def _sort_words_by_frequency(words: WordSpans, counts: np.ndarray) -> HashSets:
    """Return each line's distinct words, sorted by ascending corpus frequency and then by hash."""
    vocabulary, codes = distinct(words.hashes())
    order = np.argsort(counts[_hash_to_slots(vocabulary)], kind="stable")
    words_per_line = words.per_text()
    sort_keys = np.sort(
        group_indices(words_per_line) << 32 | invert_permutation(order)[codes]
    )
    sort_keys = sort_keys[runs(sort_keys)[0]]
    return HashSets(
        vocabulary[order][sort_keys & 0xFFFFFFFF],
        np.bincount(sort_keys >> 32, minlength=len(words_per_line)),
    )


def _iter_matches(
    entries: DataFrame,
    number: int | None,
    texts: DataFrame,
    percent: int,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield the matches from each pass. A line keeps probing until it matches or runs out of candidates."""
    for probe_limit in iter_probe_limits():
        probed = search(
            entries,
            _ENTRY_DTYPE,
            _LINE_ID_COLUMNS,
            probe_limit,
            partial(_generate_candidates, percent, probe_limit),
            _PROBE_SCHEMA,
            number,
        )
        probed, metrics = workspace.save(
            "probed", probed, unfinished=count_if("unfinished")
        )

        overlap_counts = (
            probed.select(*_LINE_ID_COLUMNS, inline("partners"))
            .groupBy(*_LINE_ID_COLUMNS, *_MATCH_COLUMNS, "votes_needed")
            .count()
        )
        pairs, pair_metrics = workspace.save(
            "pairs",
            overlap_counts.where("count >= votes_needed").select(
                *_LINE_ID_COLUMNS, *_MATCH_COLUMNS
            ),
        )
        matches = pairs
        if pair_metrics["row_count"]:
            matches = workspace.save(
                f"matches-{probe_limit}",
                _verify_candidates(pairs, texts, percent, workspace),
            ).rows
            yield matches
        if not metrics["unfinished"]:
            return

        pending_lines = (
            probed.where("unfinished")
            .select(*_LINE_ID_COLUMNS)
            .distinct()
            .join(matches, _LINE_ID_COLUMNS, "anti")
        )
        pending_lines, metrics = workspace.save(
            "searching", pending_lines.withColumn("probing", lit(True))
        )
        if not metrics["row_count"]:
            return
        entries = workspace.save(
            "sets", _filter_to_probed_buckets(probed.where("visit = 0"), pending_lines)
        ).rows
        number = None


def _filter_to_probed_buckets(
    entries: DataFrame, pending_lines: DataFrame
) -> DataFrame:
    """Keep entries whose bucket has a pending line, and recompute slice counts from actual bucket sizes."""
    entries = (
        entries.select(*_PASSTHROUGH_COLUMNS)
        .join(pending_lines, _LINE_ID_COLUMNS, "left")
        .fillna(False, "probing")
    )
    n_slices = ceil(count("*") / SLICE_ROWS.of(entries)).alias("slices")
    buckets = entries.groupBy("key").agg(n_slices, bool_or("probing").alias("probed"))
    entries = entries.join(
        prepare_for_skew_join(buckets.where("probed").drop("probed")), "key"
    )
    return entries.withColumns({name: array(name) for name in ("key", "slices")})


def _generate_candidates(percent: int, reach: int, rows: Entries) -> pa.Table:
    """Return entries with their candidates, keeping those that are paired or could be in a later pass."""
    probe_result = probe(
        rows, _build_candidate_filters(rows, percent), reach, only_earlier=True
    )
    sizes = rows["size"].astype(np.int64)
    required_overlap = _required_prefix_overlap(
        np.minimum(sizes[probe_result.probers], sizes[probe_result.partners]), percent
    )
    candidates = pa.StructArray.from_arrays(
        [
            *(rows[name][probe_result.partners] for name in _LINE_ID_COLUMNS),
            required_overlap.astype(np.int32),
        ],
        [*_MATCH_COLUMNS, "votes_needed"],
    )
    bucket_starts, bucket_sizes = runs(rows["bucket"])
    keep_mask = np.repeat(
        np.logical_or.reduceat(probe_result.unfinished, bucket_starts), bucket_sizes
    ) | (rows["slices"] > 1)
    keep_mask[probe_result.probers] = keep_mask[probe_result.partners] = True
    return pa.table(
        {
            **{
                name: rows[name][keep_mask] for name in (*_PASSTHROUGH_COLUMNS, "visit")
            },
            "partners": list_array(
                candidates,
                np.bincount(probe_result.probers, minlength=len(sizes))[keep_mask],
            ),
            "unfinished": probe_result.unfinished[keep_mask],
        }
    )


def _build_candidate_filters(rows: Entries, percent: int) -> list:
    sizes = rows["size"].astype(np.int64)
    positions = rows["position"]
    doc_ids, line_numbers = (rows[name] for name in _LINE_ID_COLUMNS)
    parities = np.column_stack([rows["parity_a"], rows["parity_b"]]).view(np.uint64)
    # If this is one of the first k shared words (k = required prefix overlap), the total overlap is at most k plus the words after it.
    max_overlap = np.minimum(
        sizes, sizes - positions + _required_prefix_overlap(sizes, percent) - 1
    )
    max_candidate_size = max_overlap * (100 + percent) // percent - sizes
    size_limits = np.column_stack(
        [sizes, np.minimum(max_candidate_size, sizes.max())]
    ).astype(np.int32)

    def passes_length_and_position_filters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limits_a = size_limits.take(a, axis=0)
        limits_b = size_limits.take(b, axis=0)
        return (limits_b[:, 0] <= limits_a[:, 1]) & (limits_a[:, 0] <= limits_b[:, 1])

    def passes_bitmap_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        hamming_low, hamming_high = np.bitwise_count(
            parities.take(a, axis=0) ^ parities.take(b, axis=0)
        ).T
        return (hamming_low + hamming_high) * np.int64(100 + percent) <= (
            sizes.take(a) + sizes.take(b)
        ) * (100 - percent)

    def is_earlier(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(
            doc_ids[b] == doc_ids[a],
            line_numbers[b] < line_numbers[a],
            doc_ids[b] < doc_ids[a],
        )

    return [passes_length_and_position_filters, passes_bitmap_filter, is_earlier]


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Verify candidate pairs against their full word sets and return the earliest match for each line."""
    line_ids = pairs.select(*_LINE_ID_COLUMNS).union(pairs.select(*_MATCH_COLUMNS))
    line_numbers = line_ids.groupBy("doc_id").agg(collect_set("line").alias("numbers"))
    candidate_docs = prefilter_by_keys(texts, line_ids.select("doc_id")).join(
        line_numbers, "doc_id"
    )
    lines = (
        candidate_docs.select("doc_id", inline(_select_lines_by_number(col("numbers"))))
        .dropna()
        .distinct()
    )
    lines = workspace.save("texts", lines).rows
    text_pairs = pairs.join(
        lines.toDF(*_MATCH_COLUMNS, "other_text"), _MATCH_COLUMNS
    ).join(lines, _LINE_ID_COLUMNS)
    matches = (
        confirmed(text_pairs, 1, percent)
        .groupBy(*_LINE_ID_COLUMNS)
        .agg(F.min(struct(*_MATCH_COLUMNS)).alias("match"))
    )
    return matches.select(*_LINE_ID_COLUMNS, "match.*")
