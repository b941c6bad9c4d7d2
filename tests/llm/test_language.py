"""Tests for language identification."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.llm import language, queries
from gridmart.llm.language import (
    identify_languages,
    keep_known_languages,
    fit_language_filters,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    table,
)

LABELLED_SCHEMA = "lang string, text string"

TEXTS = [
    None,
    "",
    "12 + 34 = 46 \U0001f600",
    "qxz wvj fgq",
    generate_text(20, 1, "bb").upper(),
    *[generate_text(20, 2, "cc")] * 2,
    generate_text(300, 3, "aa") + " " + generate_text(300_000, 4, "bb"),
]


@pytest.fixture(scope="module")
def filters(spark):
    train_rows = [(lang, generate_text(3000, 0, lang)) for lang in SYLLABLES]
    return fit_language_filters(
        table(
            spark, LABELLED_SCHEMA, [*train_rows, (None, "qxz wvj fgq"), ("dd", None)]
        )
    )


def test_identifies_language_from_full_text_and_returns_und_without_letters(
    spark, filters
):
    docs = make_documents(spark, TEXTS).withColumns(
        {"score": F.lit("mine"), "verdict": F.lit("mine")}
    )
    rows = collect_sorted_by_id(identify_languages(docs, filters))
    assert sorted(filters.languages) == ["aa", "bb", "cc"]
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in filters.languages and rows[3].score == 0
    assert [row.lang_pred for row in rows[4:]] == ["bb", "cc", "cc", "bb"]
    assert all(0.95 < row.score <= 1 and row.verdict == "mine" for row in rows[4:])


def test_keeps_only_documents_in_known_languages(spark, filters):
    docs = make_documents(spark, TEXTS).withColumns(
        {"score": F.lit(-1), "row": F.lit(None)}
    )
    assert (
        collect_sorted_by_id(keep_known_languages(docs, filters))
        == collect_sorted_by_id(docs)[4:]
    )


def test_empty_training_set_predicts_und_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_filters(table(spark, LABELLED_SCHEMA, []))
    docs = make_documents(spark, TEXTS[:5])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert keep_known_languages(docs, empty_model).count() == 2


def test_breaks_ties_by_training_size_with_more_than_eight_languages(spark):
    train_rows = [(f"l{n}", "same " * (n + 1)) for n in range(10)]
    model = fit_language_filters(
        table(spark, LABELLED_SCHEMA, [*train_rows, ("last", "own")])
    )
    rows = collect_sorted_by_id(
        identify_languages(make_documents(spark, ["same", "own"]), model)
    )
    assert [row.lang_pred for row in rows] == ["l9", "last"]


def test_fits_and_identifies_300_languages(spark):
    texts = [chr(0x4E00 + n) * 4 for n in range(300)]
    model = fit_language_filters(
        table(spark, LABELLED_SCHEMA, [(f"l{n}", texts[n]) for n in range(300)])
    )
    rows = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts).coalesce(1), model)
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        (f"l{n}", 1) for n in range(300)
    ]


def test_bloom_filter_predictions_match_exact_ngram_sets(spark):
    train_rows = [
        (lang, generate_text(400 - 50 * n, 0, lang)) for n, lang in enumerate(SYLLABLES)
    ]
    sizes_per_doc = np.random.default_rng(0).integers(1, 30, (150, 3)).tolist()
    texts = [
        ", 1-".join(
            generate_text(size, n, lang).title() for size, lang in zip(sizes, SYLLABLES)
        )
        for n, sizes in enumerate(sizes_per_doc)
    ]
    model = fit_language_filters(
        table(spark, LABELLED_SCHEMA, train_rows), min_share=4e-4
    )
    rows = collect_sorted_by_id(identify_languages(make_documents(spark, texts), model))
    expected = brute_force.languages(train_rows, texts, min_share=4e-4)
    assert [(row.lang_pred, row.n_grams) for row in rows] == [
        prediction[:2] for prediction in expected
    ]
    assert [row.score for row in rows] == pytest.approx(
        [prediction[2] for prediction in expected], abs=1e-6
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_feed, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    corrupted_lang = F.when(is_held_out, "zz").otherwise(F.col("lang"))
    docs = queries.read_table(spark, small_feed).withColumn("lang", corrupted_lang)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df, expected_df = (
        queries.document_languages(spark, str(path)) for path in (tmp_path, small_feed)
    )
    assert collect_sorted_by_id(actual_df) == collect_sorted_by_id(expected_df)


def test_scores_correct_for_false_positives_of_saturated_filter(filters):
    noise = np.random.default_rng(0).random(len(filters.masks)) < 0.95
    saturated_model = language.LanguageFilters(
        (*filters.languages, "noise"),
        filters.masks | (noise[:, None] << 3).astype(np.uint8),
        np.append(filters.false_positive_rates, 0.95**3),
    )
    mixed_texts = pa.array(
        [generate_text(400, 5, "aa") + " " + generate_text(200, 6, "cc")]
    )
    (prediction,) = language._predict(mixed_texts, saturated_model).to_pylist()
    assert prediction["lang_pred"] == "aa" and prediction["score"] < 0.95**3


def test_held_out_sample_documents_are_identified(spark, sample_feed):
    labels = dict(
        queries.read_table(spark, sample_feed).select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, sample_feed).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )
