"""Queries that run each operator with its production parameters on the tables in a corpus folder.

Texts and token ids are replaced with checksums to keep the results small.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import language, licenses, mixing, packing, quality, secrets, sharding
from gridmart.llm.decontamination import find_benchmark_overlaps
from gridmart.llm.expressions import text_or_empty
from gridmart.llm.infilling import fill_in_middle, restore_text
from gridmart.llm.minmax_hash import find_near_duplicate_groups
from gridmart.llm.range_join import find_near_duplicate_vectors
from gridmart.llm.resampling import fit_importance, resample, add_importance_weights
from gridmart.llm.substrings import remove_repeated_passages
from gridmart.llm.tokens import Encoder, tokenize_into_pieces
from gridmart.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

MAX_TRUSTED_DOCUMENTS = 250_000

SHARDS = 24

# Each record stores a 64-bit id in addition to the text.
RECORD_OVERHEAD_BYTES = 8


def read_table(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory from ``corpus_dir``."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarize the result per document."""
    deduplicated = remove_repeated_passages(read_table(spark, corpus_dir))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's declared licenses, license class and matching sentences."""
    scanned = licenses.scan_licenses(read_table(spark, corpus_dir))
    csv_cols = (
        F.array_join(name, ",").alias(name)
        for name in ("licenses", "license_sentences")
    )
    return scanned.select("doc_id", "license_class", *csv_cols)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, with a third ``held_out`` from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_table(spark, corpus_dir).withColumn("held_out", fold.eqNullSafe(1))
    filters = language.fit_language_filters(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and duplicate group at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def document_quality(
    spark: SparkSession, corpus_dir: str, max_trusted: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Return each document's quality statistics, score and ``kept`` flag.

    The trusted multinomial is fitted on a random sample of at most ``max_trusted`` documents
    labeled good and not toxic. Their ids are broadcast to avoid shuffling the text. The raw
    multinomial is always fitted on all documents.
    """
    docs = read_table(spark, corpus_dir).select("doc_id", "text")
    labels = read_table(spark, corpus_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    trusted_ids = (
        labels.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    flagged = docs.join(
        F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    log_ratios = quality.fit_log_ratios(flagged, F.col("trusted"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = quality.score_quality(docs, log_ratios)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2048-token training sequences."""
    return packing_manifest(read_table(spark, corpus_dir), F.col("doc_id"))


def packing_manifest(
    docs: DataFrame, order: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """The documents' pieces, packed in this order. ``tokenizers`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    keyed_docs = docs.select("doc_id", "text", order.alias("turn"))
    pieces = tokenize_into_pieces(
        keyed_docs, Encoder(path, by_word=True), END_OF_DOCUMENT_ID, keep=["turn"]
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    manifest = pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "turn"
    )
    return packing.pack_pieces(manifest, order=["turn", "start"]).drop("turn")


def document_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's duplicate group at Jaccard similarity >= 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir))


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger, and count the matches per generic kind.

    Generic spans cover the whole match, so an assignment's span starts at the variable name.
    """
    whole_match_rules = [
        replace(rule, whole_match=True) for rule in secrets.GENERIC_RULES
    ]
    rules = [*whole_match_rules, *secrets.FORMAT_RULES]
    ledger = secrets.ScanLedger(spark, new_scratch_path(spark, "ledger"))
    scanned = secrets.scan_secrets(read_table(spark, corpus_dir), ledger, rules)
    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights the sources with most text."""
    docs = read_table(spark, corpus_dir)
    mixed = mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))
    return mixed.select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "selected",
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after resharding to 25."""
    text_metadata = {
        "size": F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES,
        "text_crc32": F.crc32(text_or_empty()),
    }
    # Compute size and checksum before sharding to avoid shuffling the text.
    docs = read_table(spark, corpus_dir).withColumns(text_metadata)
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        *text_metadata,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    overlaps = find_benchmark_overlaps(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def infilling_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with output and restored text checksums."""
    return fill_in_middle(read_table(spark, corpus_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def importance_sample(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the 5% that are sampled."""
    docs = read_table(spark, corpus_dir).select("doc_id", "text")
    model = fit_importance(docs, read_table(spark, corpus_dir, "benchmark"))
    resampled = resample(add_importance_weights(docs, model).drop("text"))
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
