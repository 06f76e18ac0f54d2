"""Five pipeline stages that turn raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus folder. All but the last
preserve their input columns. Nulls, empty and long texts, duplicate rows and empty tables are handled
as documented by the underlying operator; each stage documents any additional behaviour.

The stages share Python workers, so those that send text to Python limit the session's Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    crc32,
    length,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from leadline.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_profiles,
)
from leadline.llm.line_dedup import remove_repeated_lines
from leadline.llm.mixing import mix_sources
from leadline.llm.near_duplicates import find_near_duplicates
from leadline.llm.packing import pack_documents
from leadline.llm.queries import MIXTURE, PACKING, TOKENIZER
from leadline.llm.text import WORD_PATTERN, limit_arrow_batch_size
from leadline.llm.tokens import resolve_tokenizer_path
from leadline.sources.workspace import leaves_only_result

MIN_LANGUAGE_SCORE = 0.2
"""Below this score, very few of a text's frequent n-grams match a known language."""


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the corpus's languages; fill in a null `lang`."""
    limit_arrow_batch_size(spark)
    scored = identify_languages(
        _alias_passthrough_columns(docs, "text", "lang"), train_language_profiles(docs)
    )
    accepted = scored.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _restore_passthrough_columns(
        accepted.withColumn("lang", coalesce("lang", "lang_pred")), docs, "text", "lang"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove duplicate lines, keeping the first, and drop documents left with no words as a result."""
    limit_arrow_batch_size(spark)
    used_cols = "doc_id", "text", "n_chars"
    is_unchanged = col("n_removed") == 0
    cleaned = remove_repeated_lines(_alias_passthrough_columns(docs, *used_cols)).where(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return _restore_passthrough_columns(
        cleaned.withColumn("n_chars", n_chars), docs, *used_cols
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on five-word shingles).

    Rows without an id are always kept. Rows that share a `doc_id` are kept or dropped together; if
    kept, they are deduplicated by text.
    """
    limit_arrow_batch_size(spark)
    used_cols = "doc_id", "text"
    aliased = _alias_passthrough_columns(docs, *used_cols)
    flagged_ids = _ids_with_surplus(docs)
    result = aliased.join(flagged_ids, "doc_id", "anti")
    duplicate_ids = flagged_ids.where("kept")
    if not duplicate_ids.isEmpty():
        row = struct(*aliased.columns)
        duplicate_groups = aliased.join(duplicate_ids, "doc_id", "semi").groupBy(
            *used_cols
        )
        deduplicated = duplicate_groups.agg(
            min_by(row, xxhash64(to_json(row))).alias("row")
        )
        result = result.unionByName(deduplicated.select("row.*"))
    return _restore_passthrough_columns(result, docs, *used_cols)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their `doc_id`."""
    used_cols = "doc_id", "text", "source"
    return _restore_passthrough_columns(
        mix_sources(_alias_passthrough_columns(docs, *used_cols), MIXTURE),
        docs,
        *used_cols,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each document segment with its token ids, their checksum, and its position in a sequence."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), PACKING).withColumn(
        "ids_crc32", crc32("ids")
    )


@leaves_only_result
def _ids_with_surplus(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` that is not `kept` or that appears in multiple rows."""
    by_id = find_near_duplicates(docs).groupBy("doc_id")
    id_stats = by_id.agg(bool_and("kept").alias("kept"), count("*").alias("copies"))
    return id_stats.where("not kept or copies > 1").drop("copies")


def _alias_passthrough_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Alias the columns an operator does not use, so that its output columns cannot overwrite them."""
    return docs.toDF(*_passthrough_aliases(docs, used_cols))


def _restore_passthrough_columns(
    result: DataFrame, docs: DataFrame, *used_cols: str
) -> DataFrame:
    return result.select(*_passthrough_aliases(docs, used_cols)).toDF(*docs.columns)


def _passthrough_aliases(docs: DataFrame, used_cols: tuple[str, ...]) -> list[str]:
    return [
        name if name in used_cols else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
