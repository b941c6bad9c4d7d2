"""Tests for the fill-in-the-middle transformation and the learned index that locates split points."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmart.llm import queries, rank_index
from gridmart.llm.frames import stored
from gridmart.llm.infilling import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from gridmart.llm.rank_index import (
    MAX_ERROR,
    build_boundary_index,
    fit_segments,
    get_byte_offset,
    count_units,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    table,
)
from tests.plans import physical_plan

OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")

UNIT_PATTERNS = {"code_point": "(?s).", "word": r"(?a)\S+\s*|\s+", "line": ".*\n|.+"}


def generate_mixed_script_text(seed, num_runs):
    """Generate runs of 1- to 4-byte UTF-8 characters mixed with partial sentinel tokens."""
    rng = random.Random(seed)
    fragments = ["a", " ", "\n", "é", "語", "\U0001f600", "<", "<S", "M>", "\0"]
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 2, 40]) for _ in range(num_runs)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 4, 300]), st.integers(1, 200)), max_size=12
    )
)
def test_segment_residuals_are_bounded_and_recover_exact_offsets(runs):
    offsets = np.cumsum([0, *(step for step, count in runs for _ in range(count))])
    knots, residuals = fit_segments(offsets, np.unique([0, len(offsets) - 1]))
    predicted = np.floor(
        np.interp(np.arange(len(offsets)), knots, offsets[knots]) + 1e-9
    )
    assert (predicted + residuals == offsets).all()
    assert np.abs(residuals).max() <= MAX_ERROR


def test_index_is_much_smaller_than_offset_list():
    texts = pa.array(
        ["skipped", generate_text(5000, 1), "語" * 5000, generate_text(5000, 1, "bb")]
    )[1:]
    ascii_index, cjk_index, mixed_index = rank_index._build_index_batch(
        texts, rank_index.UNITS["code_point"]
    ).to_pylist()
    assert (len(ascii_index["ranks"]), ascii_index["residuals"]) == (2, b"")
    assert cjk_index == {"ranks": [0, 5000], "offsets": [0, 15_000], "residuals": b""}
    assert 2 < len(mixed_index["ranks"]) < mixed_index["ranks"][-1] / 300
    assert len(mixed_index["residuals"]) == (mixed_index["ranks"][-1] + 1) // 2


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_index_returns_exact_byte_offset_for_every_boundary(spark, monkeypatch, unit):
    monkeypatch.setattr(rank_index, "_BLOCK_BYTES", 333)
    texts = [
        "",
        None,
        "x",
        "é",
        *(generate_mixed_script_text(seed, 3 * seed) for seed in range(30)),
    ]
    indexed_df = make_documents(spark, texts).withColumn(
        "index", build_boundary_index(F.col("text"), unit)
    )
    ranks = F.sequence(F.lit(0), count_units(F.col("index")))
    offsets_df = indexed_df.select(
        "doc_id", F.transform(ranks, lambda rank: get_byte_offset(F.col("index"), rank))
    )
    units_per_doc = (re.findall(UNIT_PATTERNS[unit], text or "") for text in texts)
    expected = [
        list(accumulate((len(u.encode()) for u in units), initial=0))
        for units in units_per_doc
    ]
    assert [offsets for _, offsets in collect_sorted_by_id(offsets_df)] == expected


def test_edge_case_rows_match_brute_force_and_round_trip(spark):
    texts = [None, "", "a <M> b", "<P>", "x", generate_mixed_script_text(0, 100_000)]
    texts += [generate_mixed_script_text(seed, seed % 9) for seed in range(400)]
    rows = [
        (-3, "negative"),
        *enumerate(texts),
        *[(999, "repeated row")] * 2,
        (None, "no id"),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"form": F.lit(0), "start": F.lit("mine")}
    )
    examples = fill_in_middle(docs).withColumn(
        "back", restore_text(F.col("output"), F.col("form"))
    )

    actual = collect_sorted_by_id(
        examples.select("doc_id", *OUTPUT_COLUMNS, "back", "start")
    )
    assert actual == [
        (doc_id, *brute_force.apply_infilling(doc_id, text or ""), text or "", "mine")
        for doc_id, text in rows
    ]
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in actual)


def test_materialized_index_is_reused_across_seeds_without_python_udfs(spark):
    texts = [generate_mixed_script_text(seed, 40) for seed in range(40)]
    docs = stored(
        make_documents(spark, texts).withColumn(
            "at", build_boundary_index(F.col("text"), "line")
        )
    )
    lines_per_doc = [re.findall(UNIT_PATTERNS["line"], text) for text in texts]
    for seed in (2, 3):
        examples = fill_in_middle(docs, InfillingConfig(seed), F.col("at")).select(
            "doc_id", *OUTPUT_COLUMNS
        )
        assert "Python" not in physical_plan(examples)
        expected = [
            (n, *brute_force.apply_infilling(n, lines, seed))
            for n, lines in enumerate(lines_per_doc)
        ]
        assert collect_sorted_by_id(examples) == expected


def test_rates_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("«pre»", "«suf»", "«mid»")
    examples = fill_in_middle(
        make_documents(spark, ["a <P> b"] * 20), InfillingConfig(1, 100, 100, sentinels)
    )
    rows = examples.select(
        "output", restore_text(F.col("output"), F.col("form"), sentinels)
    ).collect()
    assert all(
        output.startswith("«suf»") and text == "a <P> b" for output, text in rows
    )


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("a", "a", "c"), ("##", "b", "c"), ("ab", "bc")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_empty_input_returns_no_rows(spark):
    assert (
        fill_in_middle(make_documents(spark, [])).select(*OUTPUT_COLUMNS).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_feed):
    expected = []
    for row in collect_sorted_by_id(queries.read_table(spark, sample_feed)):
        *split_fields, output = brute_force.apply_infilling(row.doc_id, row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (output, row.text)
        )
        expected.append((row.doc_id, *split_fields, *digests))
    assert (
        collect_sorted_by_id(queries.infilling_examples(spark, sample_feed)) == expected
    )
