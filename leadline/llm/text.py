"""Word splitting utilities: column expressions and vectorised operations on Arrow batches of text.

A word is a run of characters other than ASCII whitespace. Within tasks, words are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    transform,
)
from pyspark.sql.types import StructType

from leadline.llm.arrays import (
    GOLDEN_RATIO_64,
    get_byte_buffers,
    concat_ranges,
    runs,
    mix64,
    group_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` (e.g. a text's words) once per row and pass it to `func`, which may reuse it in loops."""
    return transform(array(value), lambda x: func(x))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few chunks of text, unless the user has configured a size.

    Each task holds several copies of its batch outside the executor heap, and Python workers retain that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * _CHUNK_BYTES))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `size` bytes of `text`, to bound memory use."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        for start, count in zip(*runs(np.cumsum(row_sizes) // size)):
            yield batch.slice(start, count)


def with_computed_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns that `compute` returns for each chunk of texts, replacing any with the same names.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        chunk_results = (
            compute(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, output_schema.names)
                for arrays in chunk_results
            ]
        )

    # Wrap the UDF in a generator so that a filter on its result does not evaluate it a second time.
    results = inline(array(arrow_udf(compute_batch, output_schema)(text_or_empty())))
    return docs.drop(*output_schema.names).select("*", results)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as spans of a UTF-8 byte buffer."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray | None = None) -> WordSpans:
        """Split texts on whitespace, or on bytes marked false in the 256-entry lookup table `is_word_byte`.

        Each text in `data` is followed by a newline.
        """
        data, offsets = get_byte_buffers(texts)
        data = np.insert(data, offsets[1:], ord("\n"))
        in_word = (
            (data != 32) & (data - np.uint8(9) > 4)
            if is_word_byte is None
            else is_word_byte[data]
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(
            data,
            offsets + np.arange(len(offsets)),
            boundaries[::2].copy(),
            boundaries[1::2] - boundaries[::2],
        )

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_offsets))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.span_hashes(self.starts, self.lengths)

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = mix64(
                uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        tail_hashes = hash_blocks(
            np.repeat(starts[long_spans], extra_blocks) + block_offsets,
            np.repeat(lengths[long_spans], extra_blocks) - block_offsets,
        )
        hashes[long_spans] += group_sums(tail_hashes, extra_blocks)
        return hashes
