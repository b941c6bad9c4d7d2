"""Tests for importance resampling towards a target distribution."""

from __future__ import annotations

import math
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmart.llm import queries, resampling
from gridmart.llm.resampling import (
    FeatureConfig,
    fit_importance,
    resample,
    add_importance_weights,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, generate_text, table

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
WEIGHTED_SCHEMA = "doc_id long, n_words long, weight long"


@settings(deadline=None, database=None)
@given(st.text("aZ9É語 _\n\0\x7f\x85\xa0"), st.integers(1, 4), st.integers(1, 30))
def test_chained_hashes_match_ngram_hashes_for_any_slice_size(
    text, max_ngram, slice_bytes
):
    with patch.object(resampling, "_SLICE_BYTES", slice_bytes):
        actual = [
            crc
            for _, hashes in FeatureConfig(max_ngram).hashes(text.encode())
            for crc in hashes
        ]
    assert Counter(actual) == Counter(brute_force.feature_hashes(text, max_ngram))


def test_resample_matches_brute_force_on_edge_cases_and_selects_target_like_docs(spark):
    target = [generate_text(3000, 0, "bb"), None, ""]
    rows = [
        (n, generate_text(15 + n % 20, n, "bb" if n % 3 == 0 else "aa"))
        for n in range(300)
    ]
    rows += [
        (301, None),
        (302, ""),
        (304, generate_text(60_000, 1)),
        (None, generate_text(60, 1, "bb")),
    ]
    rows += [(303, generate_text(90, 2, "bb").upper())] * 2
    conflicting_columns = dict.fromkeys(["rank", "weight", "place"], F.lit("mine"))
    docs = (
        table(spark, DOCUMENT_SCHEMA, rows)
        .withColumns(conflicting_columns)
        .repartition(5)
    )

    resampled_df = resample(
        add_importance_weights(
            docs, fit_importance(docs, make_documents(spark, target))
        ),
        percent=20,
    )
    assert_same_rows(
        collect_sorted_rows(resampled_df, *OUTPUT_COLUMNS),
        brute_force.importance_sample(rows, target, 20),
    )
    selected_rows = collect_sorted_rows(
        resampled_df.filter("rank > 0"), "doc_id", "place"
    )
    assert len(selected_rows) == 45 and all(
        (n or 0) % 3 == 0 and passthrough == "mine" for n, passthrough in selected_rows
    )


def test_ties_at_cutoff_are_broken_by_smallest_id(spark):
    ids = [None, *range(9)]
    zero_weight_df = resample(table(spark, WEIGHTED_SCHEMA, [(n, 0, 0) for n in ids]))
    noise_by_id = dict(collect_sorted_rows(zero_weight_df, "doc_id", "score"))
    tied_df = table(
        spark,
        WEIGHTED_SCHEMA,
        [(n, 19 if n == 0 else 20, -noise_by_id[n]) for n in [*ids, 3]],
    )
    assert collect_sorted_rows(
        resample(tied_df, percent=30).filter("rank > 0"), "doc_id", "rank"
    ) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(resample(tied_df, percent=100), "doc_id", "rank")[
        :2
    ] == [(None, 10), (0, None)]


def test_selection_probability_scales_with_importance_weight(spark):
    weighted_df = spark.range(200_000).selectExpr(
        "id doc_id", "20 n_words", "id % 2 * 1099 weight"
    )
    counts_by_weight = dict(
        resample(weighted_df, 2).filter("rank > 0").groupBy("weight").count().collect()
    )
    assert counts_by_weight[0] + counts_by_weight[1099] == 4000
    assert counts_by_weight[1099] / counts_by_weight[0] == pytest.approx(
        math.exp(1.099), rel=0.1
    )


def test_handles_empty_corpus_and_empty_target(spark):
    empty_df = make_documents(spark, [])
    rows = [(0, generate_text(30, 0))]
    assert (
        resample(add_importance_weights(empty_df, fit_importance(empty_df, empty_df)))
        .select(*OUTPUT_COLUMNS)
        .collect()
        == []
    )
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    resampled_df = resample(
        add_importance_weights(docs, fit_importance(docs, empty_df))
    )
    assert collect_sorted_rows(
        resampled_df, *OUTPUT_COLUMNS
    ) == brute_force.importance_sample(rows, [])


def test_sample_corpus_matches_brute_force(spark, sample_feed):
    rows = collect_sorted_rows(queries.read_table(spark, sample_feed), "doc_id", "text")
    target = [
        row.text
        for row in queries.read_table(spark, sample_feed, "benchmark").collect()
    ]
    actual = collect_sorted_rows(queries.importance_sample(spark, sample_feed))
    assert actual == brute_force.importance_sample(rows, target)
