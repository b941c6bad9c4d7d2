"""Tests for substring deduplication (removal of repeated passages)."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries, substrings
from gridmart.llm.parcels import FAN_OUT, ShuffleNetwork, Windows, unpack_parcels
from gridmart.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_words,
    collect_sorted_by_id,
    generate_text,
    table,
)


def expected_deduplicated_texts(texts, window):
    return [
        " ".join(
            word
            for position, word in enumerate(brute_force.words(text))
            if position not in repeated_positions
        )
        for text, repeated_positions in zip(
            texts, brute_force.find_repeated_positions(texts, window)
        )
    ]


def test_removes_repeated_passages_and_preserves_other_text(spark):
    passage = generate_text(35, 1)
    short_passage = generate_text(34, 2)
    long_passage = generate_text(150, 3)
    rows = [
        (0, f"{generate_text(10, 4)} {passage} {generate_text(10, 5)}"),
        (1, passage.replace(" ", " \t\n\v\f\r")),
        (2, f"{short_passage} one"),
        (3, f"{short_passage} two"),
        (4, passage.upper()),
        (5, f"{long_passage} between {long_passage}"),
        (6, f"{generate_text(60_000, 6)} {passage}"),
        (7, None),
        (8, " \n"),
        *[(9, generate_text(40, 7))] * 2,
        *[(10, "a short repeated row")] * 2,
        (None, f"{passage} end"),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in ("n_words", "address", "spans", "text_no")}
    )
    actual = collect_sorted_by_id(remove_repeated_passages(docs))

    assert [row.kept_text for row in actual] == expected_deduplicated_texts(
        [text for _, text in rows], 35
    )
    assert [(row.n_words, row.n_removed, row.longest_repeat) for row in actual] == [
        (55, 35, 35),
        (35, 35, 35),
        *[(35, 0, 0)] * 3,
        (301, 300, 140),
        (60_035, 35, 35),
        *[(0, 0, 0)] * 2,
        *[(40, 40, 40)] * 2,
        *[(4, 0, 0)] * 2,
        (36, 35, 35),
    ]
    assert actual[5].removed_spans == [(0, 150), (151, 301)]
    assert {(row.address, row.spans, row.text_no) for row in actual} == {("mine",) * 3}


@pytest.mark.parametrize("window, shortest, fan_out", [(11, 1, 100), (7, 8, 3)])
def test_repetitive_random_texts_match_brute_force(spark, window, shortest, fan_out):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aabé", k=rng.randint(0, 40))) for _ in range(150)]
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, texts), window, shortest, 60, fan_out
    )
    rows = collect_sorted_by_id(deduplicated_df)
    assert [row.kept_text for row in rows] == expected_deduplicated_texts(texts, window)
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)


def test_passage_shared_by_all_texts_does_not_skew_buckets():
    passage = generate_text(12, 1)
    batches = [
        pa.record_batch(
            {
                "text": [replace_words(passage, 11, mark=str(n)) for n in ids],
                "text_no": ids,
            }
        )
        for ids in (list(range(start, start + 50)) for start in range(0, 1000, 50))
    ]
    partition_windows = substrings._make_window_partitioner(
        substrings._make_initial_window_generator([1, 2, 3, 5, 9]),
        ShuffleNetwork.reaching(1000),
    )
    parcels = pa.Table.from_batches(partition_windows(iter(batches))).to_pandas()
    bucket_sizes = (parcels["names"].map(len) // 8).groupby(parcels["bucket"]).sum()
    assert bucket_sizes.sum() == 4 * 1000
    assert bucket_sizes.max() < 150


@pytest.mark.parametrize("terabytes, hops", [(1, 2), (100, 3)])
def test_shuffle_fan_out_per_chunk_is_bounded_at_any_corpus_size(terabytes, hops):
    bucket_size = substrings.WINDOWS_PER_BUCKET
    num_buckets = terabytes * 10**12 // 6 // bucket_size
    network = ShuffleNetwork.reaching(num_buckets)
    assert (
        network.hops == hops
        and num_buckets <= network.fan_out**hops < 1.02 * num_buckets
    )

    routing_keys = np.random.default_rng(0).integers(0, 2**64, bucket_size, np.uint64)
    parcels = network.send(
        Windows(*np.divmod(np.arange(bucket_size), 500), routing_keys),
        routing_keys,
        123_456_789,
    )
    assert len(parcels) == network.fan_out <= FAN_OUT
    for remaining_hops in reversed(range(hops - 1)):
        (parcels,) = network.relay(remaining_hops)(iter([parcels[-1:]]))
        assert len(parcels) <= network.fan_out
    for index in range(len(parcels)):
        ((bucket, windows, _),) = unpack_parcels([parcels[index : index + 1]])
        assert (windows.names % network.fan_out**hops == bucket).all()
        assert (
            routing_keys[windows.text_nos * 500 + windows.starts] == windows.names
        ).all()


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(make_documents(spark, []))
        .select("kept_text")
        .collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_feed):
    texts = [
        row.text for row in collect_sorted_by_id(queries.read_table(spark, sample_feed))
    ]
    expected_digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in expected_deduplicated_texts(texts, 35)
    ]
    actual = collect_sorted_by_id(queries.repeated_passages(spark, sample_feed))
    assert [row.kept_sha256 for row in actual] == expected_digests
