"""Schemas and reader for the tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.folder import Folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
"""The columns required by the queries. A table may have additional columns."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with all of its columns."""
    return spark.read.parquet(Folder(folder).path(name))
