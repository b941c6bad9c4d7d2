"""Tests for tokenization and sequence packing."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmart.llm.packing import assemble_sequences, pack_pieces
from gridmart.llm.packing_plan import (
    iter_exact_fit_combinations,
    fit_repeats,
    plan_packing,
)
from gridmart.llm.queries import TOKENIZER_FILE
from gridmart.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, table

TOKENIZER_DIR = os.path.expandvars("$TOKENIZER_DIR")
WORD_TOKENIZER = os.path.join(TOKENIZER_DIR, TOKENIZER_FILE)
BYTE_TOKENIZER = os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's 2024!\n\tΟΔΟΣ İx",
    "a ́é\xa0b\x1cc\0",
    "x<|endoftext|>y \U0001f600",
]


@pytest.mark.parametrize(
    "path, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_encoder_matches_tokenizer_regardless_of_cache_state(path, by_word):
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(path, by_word, cache_bytes=5000)
    for seed in range(6):
        texts = [*EDGE_CASE_TEXTS[: 2 * seed], generate_text(100 * seed, seed)]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_batched_word_encoding_matches_individual_encoding():
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    encoder = Encoder(WORD_TOKENIZER, by_word=True)
    code_points = [*range(0x21, 0x3100), *range(0xF900, 0x20000, 7)]
    words = [f"{chr(n)}{'ab'[: n % 3]}{'.,'[: n % 5 // 2]}" for n in code_points]
    for texts in (words, words[:5], ["İstanbul,", "plain", "it's"], ["123"]):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(BYTE_TOKENIZER, by_word=True)


def test_enumerates_each_exact_fit_combination_once():
    all_combinations = combinations_with_replacement(range(12, -1, -1), 3)
    assert list(iter_exact_fit_combinations(12, 3)) == [
        sizes for sizes in all_combinations if sum(sizes) == 12
    ]


def test_fitted_repeats_satisfy_kkt_conditions():
    combinations = np.array(list(iter_exact_fit_combinations(24, 3)))
    histogram = np.random.default_rng(0).integers(0, 500, 25)
    weights = np.arange(25) / 24
    repeats = fit_repeats(combinations, histogram, weights)
    matrix = np.stack(
        [np.bincount(sizes, minlength=25) for sizes in combinations], axis=1
    )
    gradient = matrix.T @ (weights**2 * (matrix @ repeats - histogram))
    assert repeats.min() == 0 and gradient.min() > -1e-5
    assert np.abs(gradient[repeats > 0]).max() < 1e-5


def test_finds_perfect_packing_where_first_fit_decreasing_is_suboptimal():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 23, 23] * 300, minlength=101)
    assert sum(pattern.repeats for pattern in plan_packing(histogram, depth=4)) == 900


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 7, 10**10]), min_size=1, max_size=20))
def test_packing_plan_matches_length_histogram(counts):
    planned_counts = Counter()
    for sizes, repeats in plan_packing(np.array([0, *counts])):
        assert sum(sizes.elements()) <= len(counts)
        planned_counts.update({size: count * repeats for size, count in sizes.items()})
    assert [planned_counts[size] for size in range(1, len(counts) + 1)] == counts


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(generate_text(n % 37, n) for n in range(200)),
        (200, generate_text(20_000, 0)),
        (201, None),
    ]
    rows += [(None, "no id"), *[(202, "repeated row")] * 2]
    pieces = tokenize_into_pieces(
        table(spark, DOCUMENT_SCHEMA, rows), Encoder(WORD_TOKENIZER, True), 1, window=64
    )
    pieces = pieces.withColumns({"offset": F.lit("x"), "size": F.lit("mine")})
    packed_df = pack_pieces(pieces, window=64, grain=2)
    sequences = {
        row[0]: row
        for row in assemble_sequences(packed_df, pad_id=7, window=64).collect()
    }

    tokens_by_doc = defaultdict(list)
    offsets_by_sequence = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        offsets_by_sequence[piece.sequence_id].append(piece.offset)

    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert tokens_by_doc == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, expected.values())) > 0.99 * 64 * len(sequences)
    for sequence_id, ids, lengths in sequences.values():
        *offsets, num_tokens = accumulate(lengths, initial=0)
        assert sorted(offsets_by_sequence[sequence_id]) == offsets
        assert np.frombuffer(ids, ID_TYPE)[num_tokens:].tolist() == [7] * (
            64 - num_tokens
        )


def test_packing_preserves_order_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(1, 33, 6000).tolist()
    rows = [(n // 2, 0, length) for n, length in enumerate(lengths)]
    pieces = table(spark, "doc_id long, start long, length long", rows)
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(pack_pieces(pieces.repartition(n), 32, grain=1))
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows

    sequences = defaultdict(list)
    for doc_id, _, _, sequence_id, _ in sorted(
        single_partition_rows, key=lambda row: row[3:]
    ):
        sequences[sequence_id].append(doc_id)
    assert all(ids == sorted(ids) for ids in sequences.values())
    first_doc_ids = [ids[0] for ids in sequences.values()]
    assert first_doc_ids == sorted(first_doc_ids)
    assert np.mean([ids[-1] - ids[0] for ids in sequences.values()]) < 0.05 * 3000

    assert len(sequences) <= 1.002 * brute_force.count_first_fit_bins(lengths, 32)


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, "length long", zip([None, 0, 5, 2049])))
