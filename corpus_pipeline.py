"""Five-stage pipeline that turns a folder of raw documents into packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadline.llm import stages
from leadline.llm.tables import read_table
from leadline.sources.workspace import Workspace

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to shared cluster storage and read back by the next stage.
    Once the write completes, the stage's intermediate tables and the previous stage's output are deleted.
    """
    output_workspace = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with Workspace(spark, name):
            docs = output_workspace.save("result", stage(spark, docs, sf_dir)).rows
    return docs
