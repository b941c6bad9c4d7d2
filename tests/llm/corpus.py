"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung eit ach ver öl ür st".split(),
    "cc": "да ну ми ко ре ли ша то".split(),
}


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    """Generate random text in which a repeated word 5-gram is extremely unlikely."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each of ``positions`` with a placeholder unique to that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
