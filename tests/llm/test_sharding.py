"""Tests for sharding with jump consistent hashing."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.sharding import (
    assign_shards,
    jump_hash,
    find_resharding_moves,
    write_shards,
)
from gridmart.session import overriding
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, table


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    ]
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    shard_columns = (jump_hash(F.col("key"), count) for count in shard_counts)
    assert table(spark, "key long", zip(keys)).select(*shard_columns).collect() == [
        tuple(brute_force.jump_hash(key % 2**64, count) for count in shard_counts)
        for key in keys
    ]


def test_resharding_moves_proportional_share_to_new_shard_only(spark):
    moves = find_resharding_moves(spark.range(25_000).toDF("doc_id"), 24, 25).collect()
    assert {row.grown_shard for row in moves} == {24}
    assert {row.shard for row in moves} == set(range(24))
    assert len(moves) == pytest.approx(1000, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    edge_case_rows = [
        (None, "a"),
        (None, "b"),
        (None, None),
        *[(7, "copy")] * 40,
        (-1, "x" * 1_000_000),
    ]
    docs = table(
        spark, DOCUMENT_SCHEMA, [*((n, "") for n in range(300)), *edge_case_rows]
    )
    docs = docs.withColumns(
        {"shard": F.lit("x"), "slot": F.lit("x"), "lane": F.lit("mine")}
    )
    sharded_df = assign_shards(docs, 5)
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text", "lane")

    shard_sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    assert len({(row[2], row[0]) for row in rows}) == 302
    with overriding(spark, {"spark.sql.shuffle.partitions": "5"}):
        repartitioned_df = assign_shards(docs.repartition(4), 5)
        assert (
            collect_sorted_rows(
                repartitioned_df, "shard", "slot", "doc_id", "text", "lane"
            )
            == rows
        )

    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=50)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        collect_sorted_rows(written_df, "shard", "slot", "doc_id", "text", "lane")
        == rows
    )
    assert len(written_df.inputFiles()) == sum(
        -(-size // 50) for size in shard_sizes.values()
    )


def test_sample_corpus_matches_brute_force(spark, sample_feed):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_feed), "doc_id", "text"
    ):
        key, text_bytes = (
            xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42),
            text.encode(),
        )
        shards = (brute_force.jump_hash(key, count) for count in (24, 25))
        expected.append(
            (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes), "key", *shards)
        )
    assert (
        collect_sorted_rows(queries.document_shards(spark, sample_feed).drop("slot"))
        == expected
    )
