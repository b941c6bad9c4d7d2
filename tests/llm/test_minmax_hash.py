"""Tests for near-duplicate detection and deduplication with min-max hashing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.minmax_hash import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_min_max_signatures,
    find_near_duplicate_groups,
)
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_words,
    collect_sorted_by_id,
    generate_text,
    table,
)

LONG_TEXT = generate_text(50_000, 1)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, ""),
    (4, "Two  WORDS"),
    (5, "two\nwords"),
    (6, "É"),
    (7, "é"),
    *[(8, generate_text(30, 2))] * 3,
    (9, LONG_TEXT),
    (10, replace_words(LONG_TEXT, 100, 40_000)),
    (11, generate_text(30, 3)),
    (11, generate_text(30, 3) + " more"),
    (None, generate_text(30, 2)),
    (None, generate_text(30, 4)),
]


def expected_groups(texts):
    shingle_sets = [brute_force.shingles(text) for text in texts]
    component_ids = brute_force.min_component_ids(
        range(len(shingle_sets)), brute_force.find_jaccard_pairs(shingle_sets)
    )
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng = np.random.default_rng(0)
    match_rates = []
    for _ in range(300):
        union = rng.integers(0, 2**63, 50, dtype=np.uint64)
        signature_a, signature_b = compute_min_max_signatures(
            [union[:40], union[10:]], permutations=100
        )
        match_rates.append((signature_a == signature_b).reshape(2, -1).mean(axis=1))
    assert np.mean(match_rates, axis=0) == pytest.approx([0.6, 0.6], abs=0.01)
    assert np.mean(match_rates, axis=1).var() < 1.2 * 0.6 * 0.4 / 200


def test_chains_dense_clusters_and_threshold_cases_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text(120, 5)
    boilerplate = generate_text(30, 6)
    chain_words = generate_text(400, 7).split()
    cluster_texts = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(1, 5)))
        for _ in range(150)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(rng.randint(2, 14), 100 + n)}" for n in range(60)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)
    ]
    threshold_texts = [
        generate_text(79, 8),
        generate_text(104, 8),
        generate_text(78, 9),
        generate_text(104, 9),
    ]
    texts = [
        *threshold_texts,
        *cluster_texts,
        *boilerplate_texts,
        *chain_texts,
        *[generate_text(20, 10)] * 100,
    ]

    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(tile_shingles=5000)
    )
    rows = collect_sorted_by_id(groups_df)
    assert rows == expected_groups(texts)
    assert [row.component_id for row in rows[:4]] == [0, 0, 2, 3]


def test_assigns_expected_groups_to_edge_case_rows(spark):
    docs = table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).withColumn(
        "component_id", F.lit("mine")
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == [
        (None, 26, None, True),
        (None, 26, 8, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        *[(8, 26, 8, True)] * 3,
        (9, 49_996, 9, True),
        (10, 49_996, 9, False),
        (11, 26, 11, True),
        (11, 27, 11, True),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    docs = table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).withColumns(
        {"head": F.lit(1), "row": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        None,
    ]


def test_sample_corpus_matches_brute_force(spark, sample_feed):
    texts = [
        row.text for row in collect_sorted_by_id(queries.read_table(spark, sample_feed))
    ]
    assert collect_sorted_by_id(
        queries.document_duplicates(spark, sample_feed)
    ) == expected_groups(texts)


def test_lsh_banding_bounds_false_negative_rate_at_every_threshold():
    assert SimilarityConfig.at(75) == SimilarityConfig()
    for percent in range(1, 101):
        config = SimilarityConfig.at(percent)
        assert (1 - (percent / 100) ** config.band_size) ** config.bands <= 2e-5
        assert config.bands <= 64 or config.band_size == 1
    with pytest.raises(ValueError):
        SimilarityConfig.at(0)
