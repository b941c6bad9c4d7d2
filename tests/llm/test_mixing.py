"""Tests for source mixing with proportionate-fair (Pfair) scheduling."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gridmart.llm import fair_schedule
from gridmart.llm.fair_schedule import build_period_schedule
from gridmart.llm.mixing import MixtureWeights, mix_sources, compute_tempered_weights
from tests.llm.corpus import table

CORPUS_SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(
        spark,
        CORPUS_SCHEMA,
        ((doc_id, source, "text") for doc_id, source in enumerate(sources)),
    )


def window(block, weight):
    return math.floor(block / weight), math.ceil((block + 1) / weight)


def assert_fair_schedule(rows, quotas):
    """Assert that each source meets its quota and each document's slot is in [release, deadline)."""
    total = sum(quotas.values())
    selected = [row for row in rows if row.selected]
    assert Counter(row.source for row in selected if row.slot < total) == quotas
    assert sorted(row.position for row in selected) == list(range(len(selected)))
    assert len({row.slot for row in rows}) == len(rows)
    assert len({(row.source, row.block) for row in rows}) == len(rows)
    for row in rows:
        weight = Fraction(quotas[row.source], total)
        assert row.weight == float(weight)
        assert (row.release, row.deadline) == window(row.block, weight)
        assert row.release <= row.slot < row.deadline


@pytest.mark.parametrize(
    "shares, block_size",
    [
        ({"big": 17, **dict.fromkeys("abcdef", 1)}, 1),
        ({"a": 5, "b": 3, "c": 3, "d": 2}, 3),
    ],
)
def test_each_source_stays_within_one_block_of_target_share(spark, shares, block_size):
    docs = make_corpus(spark, dict.fromkeys(shares, 60))
    rows = (
        mix_sources(docs, MixtureWeights(shares), block_size)
        .orderBy("position")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(60 * len(shares)))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    selected = [row for row in rows if row.selected]
    assert [row.position for row in selected] == list(range(len(selected)))
    assert rows[len(selected)].position > len(selected)
    block_counts = Counter()
    for num_slots, row in enumerate(selected[::block_size], start=1):
        block_counts[row.source] += 1
        target_counts = {
            source: Fraction(n * num_slots, sum(shares.values()))
            for source, n in shares.items()
        }
        assert all(
            abs(block_counts[source] - target_counts[source]) < 1 for source in shares
        )
    assert max(block_counts.values()) * block_size == 60


def test_assigns_expected_slots_to_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", ""),
        (2, None, "x" * 10**6),
        (3, "new", ""),
    ]
    docs = table(spark, CORPUS_SCHEMA, [*rows, (4, "banned", "")])
    docs = docs.withColumns(
        {"slot": F.lit("x"), "block": F.lit("x"), "rank": F.lit("mine")}
    )
    mixed_rows = (
        mix_sources(docs, MixtureWeights({"a": 1, "banned": 0}, rest=1))
        .orderBy("slot")
        .collect()
    )
    assert [(row.slot, row.weight, row.selected) for row in mixed_rows] == [
        (None, 0, False),
        *[(slot, 0.5, True) for slot in range(5)],
    ]
    assert [row.source for row in mixed_rows[1::2]] == ["a"] * 3
    assert {row.rank for row in mixed_rows} == {"mine"}


def test_selection_stops_at_first_slot_of_missing_source(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"a": 9}), MixtureWeights({"a": 3, "absent": 1})
    )
    assert mixed_df.filter("selected").count() == 3


def test_large_explicit_shares_are_scheduled_exactly(spark):
    shares = {"a": 70_001, "b": 20_011, "c": 9_973}
    period = sum(shares.values())
    next_block = dict.fromkeys(shares, 0)
    expected = []
    for slot in range(140):
        windows = {
            s: window(next_block[s], Fraction(shares[s], period)) for s in shares
        }
        _, source = min(
            (deadline, s)
            for s, (release, deadline) in windows.items()
            if release <= slot
        )
        next_block[source] += 1
        expected.append(source)
    mixed_df = mix_sources(
        make_corpus(spark, dict.fromkeys(shares, 100)), MixtureWeights(shares)
    )
    assert [
        row.source for row in mixed_df.filter("slot < 140").orderBy("slot").collect()
    ] == expected
    assert MixtureWeights({"a": 3 * 10**15}, rest=10**15).all_shares == [3, 1]


def test_dominant_source_is_downsampled_and_small_sources_do_not_truncate_mixture(
    spark,
):
    docs = make_corpus(
        spark, {"hot": 1600, "a": 200, "b": 198, "c": 1, "d": 1, None: 30}
    )
    weights_df = compute_tempered_weights(docs)
    quotas = {"hot": 800, "a": 200, "b": 198, "c": 1, "d": 1, None: 30}
    assert dict(weights_df.collect()) == quotas
    selected_counts = Counter(
        row.source for row in mix_sources(docs, weights_df).filter("selected").collect()
    )
    assert selected_counts["a"] == 200 and 800 <= selected_counts["hot"] < 810
    assert selected_counts >= Counter(quotas)


def test_rare_and_null_sources_are_fully_retained_in_large_corpus(spark):
    rare_sizes = {"rare": 1, None: 1}
    docs = make_corpus(spark, dict.fromkeys("abc", 7000) | rare_sizes)
    tempered_quotas = dict.fromkeys("abc", round(math.sqrt(7000 * 21_001 / 4)))
    assert_fair_schedule(
        mix_sources(docs, compute_tempered_weights(docs)).collect(),
        tempered_quotas | rare_sizes,
    )


def test_many_sources_are_weighted_individually_and_included_in_mean_size(spark):
    small_sizes = {f"site{i}": 1 + i % 3 for i in range(999)}
    docs = make_corpus(spark, small_sizes | {"hot": 1002})
    # The mean source size is 3 documents, so the "hot" quota is sqrt(1002 * 3) = 54.8, rounded to 55.
    assert_fair_schedule(
        mix_sources(docs, compute_tempered_weights(docs)).collect(),
        small_sizes | {"hot": 55},
    )


@pytest.mark.parametrize("seed", range(4))
def test_partitioned_schedule_matches_sequential_earliest_deadline_first(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(fair_schedule, "_RUN", 4**seed)
    rng = random.Random(seed)
    cohorts = [
        (i, rng.randint(1, 4 ** (i % 5)), rng.choice([1, 1, 2, 9])) for i in range(12)
    ]
    period = sum(share * members for _, share, members in cohorts)
    tasks_by_release = defaultdict(list)
    for cohort, share, members in cohorts:
        for turn in range(share * members):
            release, deadline = window(turn // members, Fraction(share, period))
            tasks_by_release[release].append((deadline, cohort, turn))
    ready_queue, expected = [], []
    for slot in range(period):
        ready_queue = sorted(ready_queue + tasks_by_release[slot])
        expected.append((*ready_queue.pop(0)[1:], slot))

    schedule_df = build_period_schedule(
        table(spark, "cohort long, share long, members long", cohorts), period
    )
    assert sorted(map(tuple, schedule_df.collect())) == sorted(expected)


@pytest.mark.parametrize("shares", [{}, {"a": -1, "b": 2}, {"a": 0}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError):
        MixtureWeights(shares)
