"""Candidate pair generation for buckets of any size, without enumerating every pair in a bucket.

An *entry* assigns a member, such as a document or a line, to the bucket for a `key`. Both similarity
operators search in passes with an increasing probe limit, `reach`. Large buckets are split into `slices`.
A `probing` entry visits up to `reach` slices and takes up to `reach` partners from each; if any slices
or partners remain, it is *unfinished*. The caller verifies the pairs, disables probing for members that
need no more partners, and runs another pass until nothing is unfinished. As a result, no matches are
missed, a task holds only slices of bounded size, and a large cluster of near-duplicates costs only a
few pairs per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit

from leadline.llm.arrays import (
    binary_array,
    get_byte_buffers,
    group_offsets,
    group_indices,
    concat_ranges,
    runs,
    mix64,
    group_sums,
)
from leadline.operators.tuning import SHUFFLE_PARTITIONS, Option

SLICE_ROWS = Option("spark.leadline.llm.sliceRows", 256)
"""Target number of entries per bucket slice."""

_INITIAL_PROBE_LIMIT = 2
_PROBE_LIMIT_GROWTH = 16
_ENTRIES_PER_GROUP = 100_000
_GROUPS_PER_PARTITION = 4
_PRUNING_RATIO = 16

Entries = dict[str, np.ndarray]
"""Entries in columnar form. Entries of a slice share a `bucket` ID and are contiguous, sorted by member.
`visit` is 0 for an entry in its home slice, where it is called a *resident*."""


class ProbeResult(NamedTuple):
    """Candidate pairs as row indices, sorted by prober, and a per-row `unfinished` mask."""

    probers: np.ndarray
    partners: np.ndarray
    unfinished: np.ndarray


def iter_probe_limits() -> Iterator[int]:
    """Return an infinite iterator of exponentially increasing probe limits, one per pass."""
    return (
        _INITIAL_PROBE_LIMIT * _PROBE_LIMIT_GROWTH**pass_index for pass_index in count()
    )


def search(
    members: DataFrame,
    entry_dtype: np.dtype,
    identity: Sequence[str],
    reach: int,
    process_group: Callable[[Entries], pa.Table],
    schema: str,
    num_entries: int | None = None,
) -> DataFrame:
    """Shuffle entries to co-locate each slice, then apply `process_group` to each group of slices.

    `members` has a column for each field of `entry_dtype`. `key` and `slices` have one element per entry,
    as a list or packed bytes; other columns either do the same or hold one value for all of the member's
    entries. A `position` field defaults to the entry's index within its member. Entries are shuffled as
    binary blobs of packed records to avoid Spark's per-row overhead.

    `num_entries` estimates how many entries are shuffled, including copies sent to other slices. By
    default it is computed from `slices`.
    """
    if num_entries is None:
        num_entries = (
            members.select(explode("slices"))
            .agg(F.sum(least("col", lit(reach))))
            .first()[0]
        )
    min_groups = _GROUPS_PER_PARTITION * SHUFFLE_PARTITIONS.of(members)
    num_groups = max((num_entries or 0) // _ENTRIES_PER_GROUP, min_groups)
    record = np.dtype([*entry_dtype.descr, ("visit", "<i4")])

    def unpack_and_process(packed: pa.Table) -> pa.Table:
        records = get_byte_buffers(packed["records"])[0].view(record)
        buckets = _hash_buckets(records, identity)
        order = np.lexsort([*(records[name] for name in reversed(identity)), buckets])
        return process_group(
            {
                "bucket": buckets[order],
                **{name: records[name][order] for name in record.names},
            }
        )

    pack = partial(_pack_entries, record, identity, reach, num_groups)
    input_df = members.select(
        *(name for name in entry_dtype.names if name in members.columns)
    )
    return (
        input_df.mapInArrow(pack, "group long, records binary")
        .groupBy("group")
        .applyInArrow(unpack_and_process, schema)
    )


def probe(
    entries: Entries,
    filters: Sequence[Callable],
    reach: int,
    only_earlier: bool = False,
) -> ProbeResult:
    """Pair each probing row with the first `reach` residents of its slice that pass all filters.

    A filter takes the row indices of probers and residents and returns a boolean mask. All slices are
    scanned in lockstep, one resident per step, so memory does not grow with the number of comparisons.
    With `only_earlier`, a row is compared only with the residents that precede it.
    """
    _, sizes = runs(entries["bucket"])
    is_resident = entries["visit"] == 0
    residents = np.flatnonzero(is_resident)
    offsets = group_offsets(group_sums(is_resident.astype(np.int64), sizes))
    starts = np.repeat(offsets[:-1], sizes)
    num_candidates = np.repeat(np.diff(offsets), sizes)
    if only_earlier:
        num_candidates = group_offsets(is_resident)[:-1] - starts
    probing = entries["probing"]

    match_counts = np.zeros(len(probing), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    # Sort probers by candidate count so that exhausted ones can be sliced off the front.
    active = np.flatnonzero(probing)
    active = active[np.argsort(num_candidates[active], kind="stable")]
    starts = starts[active]
    num_candidates = num_candidates[active]
    for step in count():
        num_done = np.searchsorted(num_candidates, step, side="right")
        active = active[num_done:]
        starts = starts[num_done:]
        num_candidates = num_candidates[num_done:]
        if not len(active):
            break
        probers = active
        partners = residents[step:].take(starts)
        for predicate in filters:
            selected = np.flatnonzero(predicate(probers, partners))
            probers = probers.take(selected)
            partners = partners.take(selected)
        match_counts[probers] += 1
        within_limit = match_counts[probers] <= reach
        pairs.append(np.stack([probers, partners])[:, within_limit])
        # Prune probers that are over the limit once that is cheaper than continuing to scan them.
        if _PRUNING_RATIO * np.count_nonzero(~within_limit) > len(active):
            selected = np.flatnonzero(match_counts.take(active) <= reach)
            active = active[selected]
            starts = starts[selected]
            num_candidates = num_candidates[selected]

    probers, partners = np.concatenate(pairs, axis=1)
    order = np.argsort(probers, kind="stable")
    unfinished = (match_counts > reach) | (probing & (entries["slices"] > reach))
    return ProbeResult(probers[order], partners[order], unfinished)


def _pack_entries(
    record: np.dtype,
    identity: Sequence[str],
    reach: int,
    groups: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack entries by shuffle group, routing each to its home slice and probing ones to later slices too."""
    for batch in batches:
        entry_counts = _count_entries(batch, record)
        for offset, num_members in zip(
            *runs(np.cumsum(entry_counts) // _ENTRIES_PER_GROUP)
        ):
            entries = _build_records(batch.slice(offset, num_members), record)
            visits = np.where(
                entries["probing"],
                np.minimum(entries["slices"].astype(np.int64), reach),
                1,
            )
            for start, size in zip(
                *runs(np.cumsum(visits) // (2 * _ENTRIES_PER_GROUP))
            ):
                records = entries.take(
                    start + group_indices(visits[start : start + size])
                )
                records["visit"] = concat_ranges(0, visits[start : start + size])
                group_ids = (_hash_buckets(records, identity) % np.uint64(groups)).view(
                    np.int64
                )
                order = np.argsort(group_ids)
                starts, sizes = runs(group_ids[order])
                packed = binary_array(records.take(order), sizes)
                yield pa.record_batch(
                    {"group": group_ids[order[starts]], "records": packed}
                )


def _count_entries(members: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    if pa.types.is_list(members["key"].type):
        return members["key"].value_lengths().to_numpy()
    return np.diff(get_byte_buffers(members["key"])[1]) // record["key"].itemsize


def _build_records(members: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    counts = _count_entries(members, record)
    per_member = np.zeros(len(members), record)
    per_entry = {"position": concat_ranges(0, counts)}
    for name, column in zip(members.schema.names, members.columns):
        if pa.types.is_list(column.type):
            per_entry[name] = column.flatten().to_numpy(zero_copy_only=False)
        elif pa.types.is_primitive(column.type):
            per_member[name] = column.to_numpy(zero_copy_only=False)
        elif record[name].shape:
            per_member[name] = (
                get_byte_buffers(column)[0]
                .view(record[name].base)
                .reshape(len(column), -1)
            )
        else:
            per_entry[name] = get_byte_buffers(column)[0].view(record[name])
    records = per_member.repeat(counts)
    for name in per_entry.keys() & record.names:
        records[name] = per_entry[name]
    return records


def _hash_buckets(records: np.ndarray, identity: Sequence[str]) -> np.ndarray:
    """Hash each record's key and target slice into a bucket ID."""
    salt = key_hash = mix64(records["key"].astype(np.uint64))
    for name in identity:
        salt = mix64(salt + records[name].astype(np.uint64))
    num_slices = records["slices"].astype(np.uint64)
    return mix64(
        key_hash + (salt % num_slices + records["visit"].astype(np.uint64)) % num_slices
    )
