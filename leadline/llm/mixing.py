"""Upsampling and downsampling of documents to reach a target mixture of sources.

Uses only DataFrame functions. Sizes are pre-aggregated before the shuffle, so a dominant source does not
cause skew. The source table is never collected to the driver, so the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from leadline.llm.text import WORD_PATTERN, text_or_empty
from leadline.operators.joins import look_up
from leadline.sources.workspace import Workspace, leaves_only_result

_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixtureConfig:
    """Target source proportions and sampling settings. Document size is measured in words."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source (0 if unlisted), or a sequence cycled over the sources in code point order, nulls last."""
    max_repeats: float = 3.0
    """Cap on a source's target, as a multiple of its size. The excess goes to the other sources by weight."""
    budget: float = 1.0
    """The sum of all targets, as a multiple of the corpus size."""
    seed: int = 0
    trials: int = 32
    """Number of seeded sampling trials; each source uses the one closest to its target. In small sources this
    biases the sample toward documents that fit the target. With 1 trial, all draws are independent."""

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or self.trials < 1
            or min(*weights, self.max_repeats, self.budget) < 0
        ):
            raise ValueError(
                f"a mixture needs weights, a trial, and no negative numbers: {self}"
            )


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig, keep_skipped: bool = False
) -> DataFrame:
    """Emit each document floor(rate) times, plus one more copy with probability rate - floor(rate).

    The sampling rate is the source's target divided by its size. Sampling uses a hash of `doc_id`, the
    seed and the source's trial, so it is deterministic across reruns and task retries. Adds or overwrites
    `size`, `source_size`, `target`, `copies` (the copy count) and `copy` (the zero-based copy index).
    With `keep_skipped`, documents that are not sampled are emitted once with a null `copy`.

    Null is treated as a regular source. A null or empty text has size 0, and a source with no words has
    rate 0. Texts are never truncated. Rows with a null `doc_id` are sampled by a hash of their text.
    Duplicate rows are counted separately and sampled identically. Ties between trials go to the first.
    Empty input produces an empty result.
    """
    # `copy` and `target` are overwritten below, so they can temporarily hold the join key and the lookup result.
    plan = struct("source_size", "target", "trial").alias("target")
    source_plans = source_targets(docs, mixture).select(
        _source_key().alias("copy"), plan
    )
    docs = docs.drop("size", "source_size", "target", "copies", "copy")
    docs_with_plan = look_up(
        docs.withColumn("copy", _source_key()), source_plans, "copy"
    ).drop("copy")

    source_size, target, trial = (
        col("target")[name] for name in ("source_size", "target", "trial")
    )
    copies = _num_copies(source_size, target, _sampling_hash(mixture.seed), trial)
    docs_with_copies = docs_with_plan.withColumns(
        dict(size=_word_count(), source_size=source_size, target=target, copies=copies)
    )
    copy_indices = expr("if(copies > 0, sequence(0, copies - 1), null)")
    return docs_with_copies.withColumn(
        "copy", (explode_outer if keep_skipped else explode)(copy_indices)
    )


@leaves_only_result
def source_targets(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each `source` with its `source_size`, `weight`, `target` word count and best `trial`."""
    workspace = Workspace(docs.sparkSession, "mixing")
    doc_sizes = docs.select(
        col("source").cast("string"), _word_count(), _sampling_hash(mixture.seed)
    )
    doc_sizes, metrics = workspace.save(
        "sized", doc_sizes.toDF("source", "size", "lot"), words=F.sum("size")
    )
    sources = workspace.save(
        "sources", doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ).rows
    sources = _with_weights(sources, mixture.weights, workspace)

    max_target = col("source_size") * float(mixture.max_repeats)
    words_per_weight = _solve_words_per_weight(
        sources, max_target, mixture.budget * (metrics["words"] or 0)
    )
    targets = sources.withColumn(
        "target", least(max_target, col("weight") * words_per_weight)
    )
    return _with_best_trial(targets, doc_sizes, mixture.trials)


def _with_best_trial(
    targets: DataFrame, doc_sizes: DataFrame, n_trials: int
) -> DataFrame:
    """Add the `trial` whose sampled word count is closest to each source's target, without rereading the text."""
    join_key = _source_key().alias("key")
    docs_with_targets = look_up(
        doc_sizes.select(join_key, "size", "lot"), targets.select(join_key, "*"), "key"
    )
    doc_trials = docs_with_targets.withColumn(
        "trial", explode(sequence(lit(0), lit(n_trials - 1)))
    )
    sampled_words = col("size") * _num_copies(
        *map(col, ("source_size", "target", "lot", "trial"))
    )
    trial_totals = doc_trials.groupBy(*targets.columns, "trial").agg(
        F.sum(sampled_words).alias("taken")
    )
    return trial_totals.groupBy(*targets.columns).agg(
        expr("min_by(trial, (abs(taken - target), trial)) as trial")
    )


def _num_copies(
    source_size: Column, target: Column, doc_hash: Column, trial: Column
) -> Column:
    rate = coalesce(try_divide(target, source_size), lit(0.0))
    uniform_draw = (
        shiftrightunsigned(xxhash64(doc_hash, trial), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    return (floor(rate) + (uniform_draw < rate - floor(rate)).cast("int")).cast("int")


def _sampling_hash(seed: int) -> Column:
    """Return the per-document hash that seeds the document's random draws in every trial."""
    return xxhash64(lit(seed), coalesce(col("doc_id").cast("string"), text_or_empty()))


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    """Return a non-null join key for `source`, so that null sources match each other."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _with_weights(
    sources: DataFrame, weights: Mapping | Sequence, workspace: Workspace
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["" if source is None else f"={source}" for source in weights]
        weight_map = map_from_arrays(
            lit(keys), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, _source_key()), lit(0.0))
        )

    # A source's global rank is its position in its sorted partition plus the row count of all earlier partitions.
    sorted_sources = sources.orderBy(asc_nulls_last("source"))
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_sources = workspace.save(
        "sources", sorted_sources.withColumns(position_columns)
    ).rows
    partition_stats = indexed_sources.groupBy("part").agg(
        count("*").alias("rows"), F.min("place").alias("first")
    )
    rank_offset = (
        F.sum("rows").over(Window.orderBy("part")) - col("rows") - col("first")
    )
    # Safe to broadcast: there is at most one row per shuffle partition.
    ranked_sources = indexed_sources.join(
        broadcast(partition_stats.select("part", rank_offset.alias("shift"))), "part"
    )
    weight_index = ((col("place") + col("shift")) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return workspace.save(
        "sources",
        ranked_sources.select("source", "source_size", weight.alias("weight")),
    ).rows


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Return words per unit of weight, redistributing the remaining budget until no more sources hit their cap."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_target <= col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - (capped_words or 0.0)) / uncapped_weight
        prev_n_capped = n_capped
