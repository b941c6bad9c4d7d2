"""Benchmark decontamination. The benchmark items are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import decontamination, queries
from gridmart.llm.decontamination import (
    WinnowingConfig,
    measure_benchmark_contamination,
    find_benchmark_overlaps,
    decontaminate,
)
from gridmart.session import overriding
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_words,
    collect_sorted_by_id,
    generate_text,
    table,
)
from tests.made_up import LARGE_TABLE_CONF

ITEM_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(overlaps_df, texts, items, window_size=10):
    rows = collect_sorted_by_id(overlaps_df)
    hit_positions = [
        {pos for span in row.hit_spans for pos in range(*span)} for row in rows
    ]
    actual = [
        (row.n_words, hits, row.item_ids) for row, hits in zip(rows, hit_positions)
    ]
    assert actual == brute_force.find_benchmark_matches(texts, items, window_size)
    assert [row.n_hit for row in rows] == list(map(len, hit_positions))
    assert all(
        span.end not in hits
        for row, hits in zip(rows, hit_positions)
        for span in row.hit_spans
    )
    return rows


def test_overlaps_handle_edge_case_documents_and_items(spark):
    long_text = generate_text(30, 1)
    short_text = "Öl ist 42"
    nine_words, ten_words = (" ".join(long_text.split()[5 : 5 + n]) for n in (9, 10))
    items = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (None, "no id"),
        (3, None),
        (4, "?!"),
        (10, ten_words),
    ]
    texts = [
        f"x {nine_words} y",
        "_-\n".join(["x", *ten_words.upper().split(), "y"]),
        f"{generate_text(200_000, 2)} {replace_words(long_text, 15)}",
        "Öl, IST 42! öl ist 42 Öl ist 421",
        "it has no id",
        None,
        "",
    ]
    rows = [*enumerate(texts), (8, long_text), (8, long_text), (None, long_text)]
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(["n_hit", "row_no"], F.lit("x"))
    )
    overlaps = find_benchmark_overlaps(
        docs, table(spark, ITEM_SCHEMA, items).withColumn("width", F.lit("x"))
    )
    overlaps = assert_matches_brute_force(overlaps, [text for _, text in rows], items)
    assert [row.n_hit for row in overlaps] == [0, 10, 29, 3, 2, 0, 0, 30, 30, 30]
    assert [row.item_ids for row in overlaps[1:5]] == [[1, 10], [1, 10], [2], []]


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(7, 2, sieve_blocks=1), WinnowingConfig(3)],
)
def test_overlaps_match_brute_force_with_hash_ties_and_chance_matches(spark, winnowing):
    rng = random.Random(winnowing.window)
    vocabulary = "ab" if winnowing.window > 3 else "abcdefghij"

    def random_text(min_words, max_words):
        return " ".join(rng.choices(vocabulary, k=rng.randint(min_words, max_words)))

    items = [
        *((n, random_text(winnowing.window - 2, 16)) for n in range(12)),
        (12, "a " * 12),
        (13, "z"),
    ]
    texts = [*(random_text(0, 60) for _ in range(200)), "a " * 500, "z a z z"]
    with overriding(spark, LARGE_TABLE_CONF):
        overlaps_df = find_benchmark_overlaps(
            make_documents(spark, texts), table(spark, ITEM_SCHEMA, items), winnowing
        )
        rows = assert_matches_brute_force(overlaps_df, texts, items, winnowing.window)
    assert 20 < sum(row.n_hit > 0 for row in rows) < len(rows)


def test_contamination_matches_brute_force_for_edge_case_items(spark):
    long_text = generate_text(40, 1)
    items = [
        (1, long_text),
        (1, long_text),
        (1, generate_text(20, 2)),
        (None, "Öl ist 42"),
        (3, None),
        (4, "?!"),
    ]
    excerpts = " ".join(long_text.split()[:12]), " ".join(long_text.split()[25:])
    texts = [
        *excerpts,
        *[f"{excerpts[0]} Öl, IST 42 {excerpts[0]}"] * 3,
        generate_text(50_000, 3),
        None,
        "",
    ]

    def expected_contamination(item_text):
        words = brute_force.plain_words(item_text)
        window_size = min(len(words), 10) or 1
        item_ngrams = brute_force.windows(words, window_size)
        doc_ngrams = [
            set(brute_force.windows(brute_force.plain_words(text), window_size))
            for text in texts
        ]
        starts = [
            pos
            for pos, ngram in enumerate(item_ngrams)
            if any(ngram in ngrams for ngrams in doc_ngrams)
        ]
        covered = {start + offset for start in starts for offset in range(window_size)}
        return (
            len(words),
            len(covered),
            sum(not ngrams.isdisjoint(item_ngrams) for ngrams in doc_ngrams),
        )

    benchmark = table(spark, ITEM_SCHEMA, items).withColumn("n_leaked", F.lit("mine"))
    actual = measure_benchmark_contamination(
        make_documents(spark, texts), benchmark
    ).collect()
    assert_same_rows(
        actual,
        [(item_id, text, *expected_contamination(text)) for item_id, text in items],
    )
    assert expected_contamination(long_text) == (40, 27, 5)


def test_empty_corpus_has_no_contamination(spark):
    result_df = measure_benchmark_contamination(
        make_documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "one two")])
    )
    assert result_df.collect() == [(1, "one two", 2, 0, 0)]


def test_shared_template_matches_all_benchmark_items(spark):
    template = generate_text(12, 1)
    items = [(n, f"{template} {generate_text(10, n)}") for n in range(100, 400)]
    texts = [
        f"{generate_text(9, n)} {template if n % 3 == 0 else ''}"
        for n in range(1000, 1600)
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents(spark, texts), table(spark, ITEM_SCHEMA, items)
    )
    assert len(assert_matches_brute_force(overlaps_df, texts, items)[2].item_ids) == 300


def test_fingerprint_density_is_one_third():
    hashes = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    fingerprints, starts, sizes = decontamination._compute_fingerprints(
        hashes, np.zeros(30_000), 10, 6
    )
    assert len(fingerprints) == pytest.approx(10_000, rel=0.02)
    assert (starts[1:] == (starts + sizes - 9)[:-1]).all() and starts[-1] + sizes[
        -1
    ] == 30_000


def test_empty_inputs_have_no_overlaps(spark):
    items_df = table(spark, ITEM_SCHEMA, [(1, "a b")])
    empty_items_df = table(spark, ITEM_SCHEMA, [])
    assert find_benchmark_overlaps(make_documents(spark, []), items_df).collect() == []
    assert find_benchmark_overlaps(
        make_documents(spark, ["a b"]), empty_items_df
    ).collect() == [(0, 2, 0, [], [])]


def test_decontaminate_removes_only_matching_spans(spark):
    items_df = table(spark, "item_id string, text string", [("q7", "what is 6 × 7")])
    texts = [
        "Quiz:\n  What is 6 × 7?  Think \U0001f600!",
        *["WHAT IS 6 × 7"] * 2,
        " Fine ",
        None,
    ]
    docs = make_documents(spark, texts).withColumns(
        {"n_hit": F.lit("x"), "hit_spans": F.lit("mine")}
    )
    cleaned_df = decontaminate(docs, items_df).select(
        "doc_id", "text", "n_hit", "item_ids", "hit_spans"
    )
    assert [row[1:] for row in collect_sorted_by_id(cleaned_df)] == [
        ("Quiz?  Think \U0001f600!", 5, ["q7"], "mine"),
        *[("", 5, ["q7"], "mine")] * 2,
        (" Fine ", 0, [], "mine"),
        (None, 0, [], "mine"),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_feed):
    texts = [
        row.text for row in collect_sorted_by_id(queries.read_table(spark, sample_feed))
    ]
    items = queries.read_table(spark, sample_feed, "benchmark").collect()

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    actual = collect_sorted_by_id(queries.benchmark_contamination(spark, sample_feed))
    assert [row[1:] for row in actual] == [
        (n_words, len(hits), len(ids), hash_ids(ids), bool(hits))
        for n_words, hits, ids in brute_force.find_benchmark_matches(texts, items)
    ]
    assert any(row.contaminated for row in actual)
