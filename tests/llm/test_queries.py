"""Tests for the predefined queries and the corpus pipeline, run on full corpus directories."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridmart.llm import plain_sql, queries
from gridmart.llm.frames import stored
from gridmart.llm.secrets import SecretRule
from gridmart.session import run_in_parallel, overriding
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import replace_words, collect_sorted_by_id, generate_text, table
from tests.llm.test_packing import WORD_TOKENIZER
from tests.made_up import LARGE_TABLE_CONF
from tests.plans import physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

NATIVE_QUERIES = [
    queries.document_licenses,
    queries.document_quality,
    queries.source_mixture,
    queries.document_secrets,
    queries.document_shards,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty")
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, schema, []).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.document_duplicates, plain_sql.DOCUMENT_DUPLICATES),
        (queries.embedding_duplicates, plain_sql.EMBEDDING_DUPLICATES),
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION),
        (queries.infilling_examples, plain_sql.INFILLING_EXAMPLES),
    ],
    ids=["documents", "embeddings", "contamination", "infilling"],
)
def test_query_results_match_reference_sql(spark, small_feed, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{small_feed}/{name}.parquet'")
    assert_same_rows(query(spark, small_feed).collect(), conn.execute(sql).fetchall())


def test_native_queries_avoid_python_udfs_and_handle_empty_corpus(spark, empty_corpus):
    for result_df in run_in_parallel(
        spark, lambda query: query(spark, empty_corpus), NATIVE_QUERIES
    ):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian", physical_plan(result_df)
        )
        assert result_df.collect() == []


def test_secret_digests_match_brute_force(spark, sample_feed):
    rules = [
        SecretRule(
            "assign",
            r"""(?i)(token|secret)["']? *[:=] *["']?([\w+/.=-]+)""",
            2,
            12,
            True,
        ),
        SecretRule("hex", "[0-9a-f]+", min_length=16),
    ]
    serialized_spans = [
        ",".join(
            "{}:{}:{}".format(*span)
            for span in brute_force.find_secret_spans(row.text, rules)
        )
        for row in collect_sorted_by_id(queries.read_table(spark, sample_feed))
    ]
    actual = collect_sorted_by_id(queries.document_secrets(spark, sample_feed))
    assert [row[1:] for row in actual] == [
        (
            s.count("assign"),
            0,
            s.count("hex"),
            hashlib.sha256(s.encode()).hexdigest(),
            s,
        )
        for s in serialized_spans
    ]
    assert any(serialized_spans)


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These credentials are fake test data.
    texts = ['\U0001f600 Token = "0123456789abcdef"', "password = only.eleven", None]
    docs = table(spark, "doc_id long, text string", list(enumerate(texts)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [((1, 0, 1), "assign:2:27,hex:11:27"), ((0, 0, 0), ""), ((0, 0, 0), "")]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.document_secrets(spark, str(tmp_path)))
    ] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for counts, spans in expected
    ]


def test_each_stage_applies_its_transform_and_preserves_other_columns(spark):
    # This token is fake test data.
    text_with_secret = (
        f'{generate_text(40, 3)} token = "0123456789abcdef" {generate_text(5, 4)}'
    )
    edge_case_rows = [
        (1, generate_text(200, 1), "aa", "web", 1),
        (2, replace_words(generate_text(200, 1), 50), "aa", "web", 1),
        *[(3, generate_text(30, 2), None, "web", None)] * 2,
        (4, text_with_secret, "aa", "web", len(text_with_secret)),
        (None, generate_text(20_000, 5, "bb"), "bb", None, 1),
        (5, None, "aa", "web", 0),
        (6, "", "aa", "web", 0),
        (7, "qxz wvj fgq", None, "web", 11),
    ]
    hot_source_rows = [
        (n, generate_text(100, n), "aa", "hot", 1) for n in range(100, 160)
    ]
    conflicting_columns = (
        "score",
        "kept",
        "secrets",
        "selected",
        "position",
        "row",
        "ids",
        "offset",
    )
    docs = table(spark, DOCUMENT_SCHEMA, edge_case_rows + hot_source_rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, "unused"))
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
        assert docs.dtypes == input_dtypes

    hot_source_ids = list(range(100, 160))
    assert ids_by_stage[0] == [1, 2, 3, 3, 4, *hot_source_ids, None]
    assert ids_by_stage[1] == ids_by_stage[2] == [1, 3, 4, *hot_source_ids, None]
    assert {1, 3, 4, None} < set(ids_by_stage[3]) and 40 < len(ids_by_stage[3]) < 60
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    redacted_text = text_with_secret.replace("0123456789abcdef", "[REDACTED]")
    assert (rows_by_id[4].text, rows_by_id[4].n_chars, rows_by_id[3].n_chars) == (
        redacted_text,
        len(redacted_text),
        None,
    )
    assert {row[5:] for row in rows_by_id.values()} == {
        ("mine",) * len(conflicting_columns)
    }

    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected_chunks = []
    for doc_id, row in rows_by_id.items():
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected_chunks.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    assert_same_rows(
        (row[:5] for row in collect_sorted_rows(pack(spark, docs, "unused"))),
        expected_chunks,
    )


def test_every_prefix_of_packed_sequences_preserves_mixture_proportions(spark):
    # Each source has a distinct text length, so ordering by length would group sequences by source.
    word_counts = {"long": 420, "medium": 190, "short": 45}
    sources = [source for source in word_counts for _ in range(300)]
    rows = [
        (n, generate_text(word_counts[source], n % 3), "aa", source, 0)
        for n, source in enumerate(sources)
    ]
    with overriding(
        spark, {**LARGE_TABLE_CONF, "spark.sql.files.maxPartitionBytes": "2000"}
    ):
        mixed_df = stored(
            corpus_pipeline.mix(spark, table(spark, DOCUMENT_SCHEMA, rows), "unused")
        )
        packed_rows = collect_sorted_rows(
            corpus_pipeline.pack(spark, mixed_df, "unused"), "sequence_id", "doc_id"
        )
    assert len(mixed_df.inputFiles()) > 1
    for source in word_counts:
        cumulative_counts = np.cumsum(
            [sources[doc_id] == source for _, doc_id in packed_rows]
        )
        expected_counts = (
            cumulative_counts[-1]
            * np.arange(1, len(packed_rows) + 1)
            / len(packed_rows)
        )
        assert np.abs(cumulative_counts - expected_counts).max() < 15


def test_each_stage_handles_all_null_rows_in_isolation(spark):
    null_row = (None,) * 5
    text_row = (2, generate_text(20, 1), "aa", None, None)
    docs = table(
        spark, DOCUMENT_SCHEMA, [null_row, null_row, (1, "", None, None, 0), text_row]
    )
    stage_outputs = run_in_parallel(
        spark,
        lambda stage: collect_sorted_rows(stage[1](spark, docs, "unused")),
        corpus_pipeline.STAGES,
    )
    assert stage_outputs[:4] == [
        [text_row],
        collect_sorted_rows(docs)[1:],
        collect_sorted_rows(docs),
        collect_sorted_rows(docs),
    ]
    assert [chunk[:3] for chunk in stage_outputs[4][:3]] == [
        (None, 0, 1),
        (None, 0, 1),
        (1, 0, 1),
    ]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert (
        corpus_pipeline.run(spark, empty_corpus).select("sequence_id").collect() == []
    )
