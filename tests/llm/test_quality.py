"""Tests for heuristic quality rules and likelihood-ratio scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.quality import fit_log_ratios, score_quality, add_surface_statistics
from tests.llm import brute_force
from tests.llm.corpus import make_documents, collect_sorted_by_id, generate_text

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text):
    words = brute_force.words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    (n_repeat_words,) = map(len, brute_force.find_repeated_positions([text], 5))
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_surface_statistics_match_brute_force(spark):
    five_words = generate_text(5, 1)
    texts = [
        None,
        "",
        " \n\n \n",
        "a\xa0b \U0001f600 <b>#1</b>\x1cx",
        "one\none\none\r\n \n \ntwo\none",
        "la " * 6,
        generate_text(9, 2),
        *[generate_text(10, 2)] * 2,
        f"{five_words} {generate_text(40, 3)} {five_words}",
        f"{five_words} {generate_text(39, 3)} {five_words}",
        generate_text(30_000, 4) + " " + generate_text(2_000, 4),
    ]
    docs = make_documents(spark, texts).withColumns(
        {"n_words": F.lit("x"), "words": F.lit("mine")}
    )
    rows = collect_sorted_by_id(
        add_surface_statistics(docs).select("doc_id", "words", *COUNT_COLUMNS)
    )
    assert [row[2:] for row in rows] == [expected_counts(text) for text in texts]
    assert [row.base_failed for row in rows[9:11]] == [False, True]
    assert {row.words for row in rows} == {"mine"}


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    docs = make_documents(spark, ["good good", "bad", "bad", None])
    is_trusted = F.when(F.col("doc_id") < 2, F.col("doc_id") == 0)
    rows = collect_sorted_by_id(score_quality(docs, fit_log_ratios(docs, is_trusted)))
    good_score = (2 * np.log(3 / (2 * 0.6 + 1)) + np.log(2 / (0.6 + 1))) / 3
    bad_score = np.log(1 / (2 * 0.6 + 1))
    assert [row.score for row in rows] == pytest.approx(
        [good_score, bad_score, bad_score, 0], abs=1e-6
    )


def test_scores_match_brute_force_with_hash_collisions(spark):
    texts = [
        f"{generate_text(n, n, lang)}!? #{n}"
        for n in range(40)
        for lang in ("aa", "bb", "cc")
    ]
    docs = make_documents(spark, texts)
    rows = collect_sorted_by_id(
        score_quality(docs, fit_log_ratios(docs, F.expr("doc_id % 3 = 0"), 501))
    )
    expected = brute_force.likelihood_ratios(texts, trusted=texts[::3], buckets=501)
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("corpus", [[], ["some text"]])
def test_falls_back_to_heuristic_rules_without_trusted_text(spark, corpus):
    log_ratios = fit_log_ratios(make_documents(spark, corpus), F.lit(False))
    rows = collect_sorted_by_id(
        score_quality(
            make_documents(spark, [generate_text(20, 1), "short"]), log_ratios
        )
    )
    assert [(row.score, row.kept) for row in rows] == [(0, True), (0, False)]


def test_model_outperforms_heuristic_rules_on_held_out_labels(spark, sample_feed):
    labels = queries.read_table(spark, sample_feed, "labels")
    docs = queries.read_table(spark, sample_feed).join(labels, "doc_id", "left")
    log_ratios = fit_log_ratios(docs, F.expr("quality = 1 AND doc_id % 2 = 0"))
    rows = score_quality(
        docs.filter("quality IS NOT NULL AND doc_id % 2 = 1"), log_ratios
    ).collect()
    passing_rows = [row for row in rows if not row.base_failed]
    assert np.mean([row.kept for row in passing_rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in passing_rows if row.quality == 0]) < 0.15
