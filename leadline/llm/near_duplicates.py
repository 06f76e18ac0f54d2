"""Near-duplicate document clustering using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation contributes two signature values: the set's minimum and maximum. Each value matches
between two sets with probability equal to their Jaccard similarity. This needs half the permutations
of standard MinHash, and the estimate has lower variance because the matches are negatively correlated.

Identical shingle sets are deduplicated first. LSH banding then assigns the remaining sets to buckets,
which are searched (see `buckets`) until every pair from different components has been checked. Every
edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    row_number,
    when,
)

from leadline.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    list_array,
    group_offsets,
    mix64,
)
from leadline.llm.buckets import SLICE_ROWS, Entries, probe, iter_probe_limits, search
from leadline.llm.sets import (
    FINGERPRINT_COLUMNS,
    HashSets,
    confirmed,
    min_required_overlap,
)
from leadline.llm.text import iter_chunks, select_id_and_text
from leadline.operators.graphs import connected_components
from leadline.operators.joins import prepare_for_skew_join, look_up, prefilter_by_keys
from leadline.sources.workspace import Workspace

_PARITY_WORDS = 32
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, parity binary"
_ENTRY_DTYPE = np.dtype(
    [
        *(
            (name, "<i8")
            for name in ("key", "slices", "doc_id", "component", "n_shingles")
        ),
        ("parity", "<u8", _PARITY_WORDS),
        ("probing", "?"),
    ]
)


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability of about 5e-6.
    """

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity of a near-duplicate pair, as a percentage."""
    permutations: int = 120
    band_values: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.permutations % self.band_values
            or not 0 < self.percent <= 100
            or self.shingle_words < 1
        ):
            raise ValueError(
                f"bands must divide the permutations, and percent lie in 1..100: {self}"
            )

    def signatures(self, shingle_sets: HashSets) -> np.ndarray:
        """Return one signature row per non-empty set: its minima under all permutations, then its maxima."""
        values = shingle_sets.elements.astype(np.uint32)
        starts = group_offsets(shingle_sets.sizes)[:-1][shingle_sets.sizes > 0]
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.permutations, 2), dtype="u4"
        )
        min_max = np.empty((2, self.permutations, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for i, (multiplier, increment) in enumerate(coefficients):
            # An odd multiplier makes this a bijection on 32-bit integers.
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            min_max[0, i] = np.minimum.reduceat(permuted, starts)
            min_max[1, i] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * self.permutations, len(starts)).T

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to a bucket key. A band holds only minima or only maxima, so its values are independent."""
        bands = signatures.reshape(
            len(signatures), signatures.shape[1] // self.band_values, self.band_values
        )
        keys = np.arange(bands.shape[1], dtype=np.uint64)
        for i in range(self.band_values):
            keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, :, i])
        return keys.view(np.int64)


def find_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and `kept` for each document.

    Clusters are the connected components of the similarity graph. Each is identified by its smallest
    `doc_id`, which is the document that is kept. Texts are never truncated. A null or wordless text has
    no shingles and forms a singleton. Rows with a null `doc_id` are dropped. Duplicate rows each get
    the same result; different texts with the same id share their edges. Other columns are ignored,
    and empty input produces empty output.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    texts = select_id_and_text(docs).where("doc_id is not null")
    signatures = workspace.save(
        "signed",
        texts.mapInArrow(partial(_compute_signatures, method), _SIGNATURE_SCHEMA),
    ).rows
    by_fingerprint = signatures.where("n_shingles > 0").groupBy(
        *FINGERPRINT_COLUMNS, "n_shingles"
    )
    signature_aggs = (first(name).alias(name) for name in ("keys", "parity"))
    distinct_sets = workspace.save(
        "sets", by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    ).rows

    labels = _find_components(distinct_sets, texts, method, workspace)
    components = _with_component(distinct_sets, labels).select(
        *FINGERPRINT_COLUMNS, "component"
    )
    return look_up(
        signatures.select("doc_id", "n_shingles", *FINGERPRINT_COLUMNS),
        components,
        *FINGERPRINT_COLUMNS,
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) as component_id",
        "doc_id = component_id as kept",
    )


def _compute_signatures(
    method: MinMaxHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = HashSets.of_shingles(chunk["text"], method.shingle_words)
        keys = method.band_keys(method.signatures(shingle_sets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                **shingle_sets.fingerprints(),
                "keys": list_array(
                    keys.ravel(), (shingle_sets.sizes > 0) * keys.shape[1]
                ),
                "parity": binary_array(
                    shingle_sets.parities(_PARITY_WORDS),
                    np.full(len(chunk), _PARITY_WORDS),
                ),
            }
        )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, method: MinMaxHash, workspace: Workspace
) -> DataFrame:
    """Return the component `label` of each `node` with an edge. A node is the smallest `doc_id` of a distinct set."""
    labels = distinct_sets.selectExpr("doc_id as node", "doc_id as label").limit(0)
    members = distinct_sets
    for iteration, reach in enumerate(iter_probe_limits()):
        members = _filter_to_mixed_buckets(_with_component(members, labels), workspace)
        if members is None:
            return labels
        if not iteration:
            ids = members.select("doc_id")
            texts = workspace.save(
                "texts",
                prefilter_by_keys(texts, ids).join(ids, "doc_id", "semi").distinct(),
            ).rows

        search_input = members.withColumns(
            {name: col("entries")[name] for name in ("key", "slices", "probing")}
        )
        candidate_fn = partial(_generate_candidates, method.percent, reach)
        candidates = search(
            search_input,
            _ENTRY_DTYPE,
            ["doc_id"],
            reach,
            candidate_fn,
            "doc_id long, partner long",
        )
        # A document collides with the same documents in many bands, so also apply the probe limit across bands.
        partner_rank = row_number().over(
            Window.partitionBy("doc_id").orderBy(asc_nulls_last("partner"))
        )
        ranked = (
            candidates.distinct()
            .withColumn("nth", partner_rank)
            .where(col("nth") <= reach + 1)
        )
        pairs = ranked.select(
            "doc_id", when(col("nth") <= reach, col("partner")).alias("partner")
        )
        pairs, metrics = workspace.save("pairs", pairs, pairs=count("partner"))

        if metrics["pairs"]:
            labels = _merge_components(
                labels, pairs.where("partner is not null"), texts, method, workspace
            )
        if metrics["pairs"] == metrics["row_count"]:
            return labels


def _with_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = members.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", coalesce("label", "doc_id")).drop("label")


def _filter_to_mixed_buckets(
    members: DataFrame, workspace: Workspace
) -> DataFrame | None:
    """Return the members of multi-component buckets with their `entries` in them, or None if there are none.

    A bucket's largest component does not probe, because the other components find all of its edges.
    """
    entries = members.select("doc_id", "component", explode("keys").alias("key"))
    bucket_stats = entries.groupBy("key").agg(
        ceil(count("*") / SLICE_ROWS.of(members)).alias("slices"),
        expr("min(component) < max(component) as is_mixed"),
    )
    mixed_buckets, metrics = workspace.save(
        "mixed", bucket_stats.where("is_mixed").drop("is_mixed")
    )
    if not metrics["row_count"]:
        return None
    # Materialize directly after the join so that Spark can split the skewed partitions of large buckets.
    entries = workspace.save(
        "entries",
        prefilter_by_keys(entries, mixed_buckets.select("key")).join(
            mixed_buckets, "key"
        ),
    ).rows
    component_sizes = entries.groupBy("key", "component").agg(
        count("doc_id").alias("share")
    )
    largest_components = component_sizes.groupBy("key").agg(
        expr("min_by(component, (-share, component)) as largest")
    )
    entries_by_doc = (
        entries.join(prepare_for_skew_join(largest_components), "key")
        .groupBy("doc_id")
        .agg(
            expr(
                "collect_set(struct(key, slices, component != largest as probing)) as entries"
            )
        )
    )
    doc_attributes = members.select("doc_id", "component", "n_shingles", "parity")
    mixed_members = doc_attributes.join(entries_by_doc, "doc_id").withColumn(
        "keys", col("entries.key")
    )
    return workspace.save("members", mixed_members).rows


def _generate_candidates(percent: int, reach: int, rows: Entries) -> pa.Table:
    """Return pairs that pass the size and bitmap filters. A null partner means more candidates may remain."""
    ids = rows["doc_id"]
    result = probe(rows, _build_candidate_filters(rows, percent), reach)
    unfinished_ids = np.unique(ids[result.unfinished])
    partners = pa.chunked_array(
        [ids[result.partners], pa.nulls(len(unfinished_ids), pa.int64())]
    )
    return pa.table(
        {
            "doc_id": np.concatenate([ids[result.probers], unfinished_ids]),
            "partner": partners,
        }
    )


def _build_candidate_filters(rows: Entries, percent: int) -> list:
    components = rows["component"]
    sizes = rows["n_shingles"]
    parities = rows["parity"]
    non_probing = ~rows["probing"]

    def is_canonical_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return non_probing[b] | (components[b] < components[a])

    def passes_size_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(sizes[a], sizes[b]) >= min_required_overlap(
            sizes[a], sizes[b], percent
        )

    def passes_bitmap_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_hamming_distance = (
            sizes[a] + sizes[b] - 2 * min_required_overlap(sizes[a], sizes[b], percent)
        )
        return (
            np.bitwise_count(parities[a] ^ parities[b]).sum(axis=1, dtype=np.int64)
            <= max_hamming_distance
        )

    return [is_canonical_order, passes_size_filter, passes_bitmap_filter]


def _merge_components(
    labels: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    method: MinMaxHash,
    workspace: Workspace,
) -> DataFrame:
    """Verify candidate pairs against their full shingle sets and return the updated component labels."""
    text_pairs = pairs.join(texts.toDF("partner", "other_text"), "partner").join(
        texts, "doc_id"
    )
    verified_pairs = confirmed(text_pairs, method.shingle_words, method.percent).select(
        "doc_id", "partner"
    )
    verified_pairs, metrics = workspace.save("links", verified_pairs)
    if not metrics["row_count"]:
        return labels
    edges = labels.union(verified_pairs).selectExpr(
        "stack(2, node, label, label, node) as (node, neighbour)"
    )
    return connected_components(edges)
