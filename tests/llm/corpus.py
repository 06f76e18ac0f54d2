"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline.llm.tables import SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to ra ri na ni shi tsu".split(),
    "lu": "lu le lö mü me be bö du de vel wen zer".split(),
    "ру": "ра ро ни на то ко ли во ст пр же ды".split(),
}

CONFLICTING_COLUMN_NAMES = (
    *(
        "size",
        "target",
        "copy",
        "source_size",
        "score",
        "predicted",
        "lang_pred",
        "held_out",
        "kept",
        "key",
    ),
    *(
        "line",
        "removed",
        "n_removed",
        "n_words",
        "component",
        "count",
        "row",
        "start",
        "shard",
        "_salt",
    ),
    *("_word", "carried_0", "rank", "id", "name", "a.b"),
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    """A row of the `documents` table."""

    doc_id: int | None
    text: str | None
    lang: str | None = "ka"
    source: str | None = "web"
    n_chars: int | None = None


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(
    rng: random.Random, num_words: int, lang: str = "ka", per_line: int = 20
) -> str:
    """Generate lines of random words in a synthetic language."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace up to `num_replacements` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_edge_case_docs(first_id: int = 10_000) -> list[Doc]:
    """Build documents covering nulls, empty and very long texts, unusual characters, ties and a duplicate row."""
    rng = random.Random(first_id)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c ",
            "\n\n",
            "one",
            "ONE",
            "two words",
            "12 34 !?",
            "a\x00b c\x1cd",
        ),
        *(
            "Ä ä İ ß ΟΔΟΣ 😀 e\u0301 \u0301e",
            "no\u00a0break\u2028here\x85 <|endoftext|> it's",
            "w" * 70_000,
        ),
        *(
            generate_text(rng, 30_000),
            generate_text(rng, 5_000, per_line=5_000),
            "again and " * 3_000,
        ),
    ]
    docs = [Doc(first_id + offset, text) for offset, text in enumerate(texts)]
    duplicate = Doc(-first_id, generate_text(rng, 60))
    return [
        *docs,
        duplicate,
        duplicate,
        Doc(None, generate_text(rng, 60)),
        Doc(2**62, generate_text(rng, 60), None, None),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMAS["documents"]
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the tables to a corpus folder as Parquet, adding conflicting columns to each."""
    for name, rows in tables.items():
        with_conflicting_columns(make_df(spark, rows, SCHEMAS[name])).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
