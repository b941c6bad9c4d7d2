"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Stage outputs are written as Parquet to shared storage, so
losing an executor recomputes at most part of one stage. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import language, mixing, queries, secrets
from gridmart.llm.expressions import storage_order
from gridmart.llm.frames import stored
from gridmart.llm.minmax_hash import drop_near_duplicates
from gridmart.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are in none of the labelled languages.

    Unlabelled rows are excluded from fitting but are still filtered.
    """
    return language.keep_known_languages(docs, language.fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Other rows are unchanged."""
    ledger = secrets.ScanLedger(spark, new_scratch_path(spark, "ledger"))
    scanned_df = secrets.scan_secrets(
        _select_with_row_struct(docs, "doc_id", "text"), ledger
    )
    redacted_df = scanned_df.withColumn(
        "text", secrets.redact_text(F.col("text"), F.col("secrets"))
    )
    redacted_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text"))
    )
    row = F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row"))
    return redacted_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select a mixture that downweights the sources with the most text, in stream order.

    Rows with a null source are treated as one additional source.
    """
    mixed_df = mixing.mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "source"),
        mixing.compute_tempered_weights(docs),
    )
    return mixed_df.filter("selected").orderBy("position").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into sequences, treating null text as empty.

    Sequences follow the storage order of the rows, which is the mixture order.
    """
    return queries.packing_manifest(docs, storage_order())


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator outputs can't overwrite it."""
    return docs.select(*columns, F.struct("*").alias("row"))
