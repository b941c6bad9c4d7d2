"""End-to-end tests for the corpus CLI jobs, from Parquet input to written output."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from gridmart.llm import cli
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_documents, replace_words, generate_text, table
from tests.llm.test_packing import WORD_TOKENIZER


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a CLI command on a DataFrame and reads back its output."""
    folders = (str(tmp_path / f"table-{number}") for number in itertools.count())

    def run(command, df, *options):
        source, target = next(folders), next(folders)
        df.write.parquet(source)
        cli.run(
            spark, cli.parse_args([command, source, "--to", target, *map(str, options)])
        )
        return spark.read.parquet(target)

    return run


def test_filter_languages_drops_unrecognized_languages(spark, job):
    rows = [
        (0, generate_text(300, 1), "aa"),
        (1, generate_text(30, 2), None),
        (2, generate_text(30, 3, "cc"), None),
    ]
    filtered = job(
        "filter-languages", table(spark, "doc_id long, text string, lang string", rows)
    )
    assert collect_sorted_rows(filtered) == rows[:2]


def test_judge_quality_flags_text_dissimilar_to_trusted_rows(spark, job):
    docs = make_documents(
        spark, [generate_text(500, 1), " ".join(map(str, range(500))), None]
    )
    scored = job("judge-quality", docs, "--trusted", "doc_id = 0")
    assert collect_sorted_rows(scored, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_scan_licenses_adds_licenses_column(spark, job):
    scanned = job(
        "scan-licenses", make_documents(spark, ["All rights reserved.", None])
    )
    assert [
        bool(licenses)
        for _, licenses in collect_sorted_rows(scanned, "doc_id", "licenses")
    ] == [True, False]


def test_redact_secrets_scans_only_new_text_on_rerun(spark, job, tmp_path):
    # The password is a dummy value for this test.
    secret_text = "password = made.up.for.a.test"
    ledger = str(tmp_path / "ledger")
    job("redact-secrets", make_documents(spark, [secret_text]), "--ledger", ledger)
    redacted = job(
        "redact-secrets",
        make_documents(spark, ["new", secret_text]),
        "--ledger",
        ledger,
    )
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        (0, "new"),
        (1, "password = [REDACTED]"),
    ]
    assert spark.read.parquet(ledger).count() == 2


def test_drop_duplicates_finds_all_pairs_at_lower_threshold(spark, job):
    # Six edits leave 66 of 96 shingles unchanged, a Jaccard similarity of 52%.
    texts = [generate_text(100, seed) for seed in range(40)]
    docs = make_documents(
        spark, [*texts, *(replace_words(text, *range(10, 70, 10)) for text in texts)]
    )
    assert collect_sorted_rows(job("drop-duplicates", docs, "--percent", 50)) == list(
        enumerate(texts)
    )


def test_cut_repeats_rewrites_only_texts_with_duplicate_spans(spark, job):
    docs = make_documents(
        spark, ["a one two three", "one two three\nb", "left  as\nit is", None]
    )
    deduplicated = collect_sorted_rows(
        job("cut-repeats", docs, "--window", 3), "doc_id", "text"
    )
    assert deduplicated == list(enumerate(["a", "b", "left  as\nit is", None]))


def test_group_embeddings_uses_cosine_threshold(spark, job):
    rows = enumerate([[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    vectors = table(spark, "vec_id long, embedding array<double>", rows)
    grouped = job("group-embeddings", vectors, "--min-cosine", 0.7)
    assert collect_sorted_rows(grouped, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_mix_respects_source_weights_and_can_be_sharded(spark, job):
    rows = [
        (doc_id, "text", source) for doc_id, source in enumerate(["books", "web"] * 6)
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    mixed = job("mix", docs, "--share", "books=2", "--rest", 1)
    assert collect_sorted_rows(mixed, "position", "source") == list(
        enumerate(["books", "books", "web"] * 3)
    )
    sharded = job("shard", mixed, "--shards", 2)
    # Sharding overwrites the mixture's slot column with the slot within the shard.
    assert collect_sorted_rows(
        sharded.drop("shard", "part", "slot")
    ) == collect_sorted_rows(mixed.drop("slot"))
    assert set(collect_sorted_rows(sharded, "shard")) == {(0,), (1,)}


def test_pack_includes_every_token_exactly_once(spark, job):
    texts = [generate_text(n_words, n_words) for n_words in (3, 20, 90)]
    pad_id = 2**32 - 1
    options = (
        "--tokenizer",
        WORD_TOKENIZER,
        "--end-id",
        1,
        "--pad-id",
        pad_id,
        "--window",
        64,
    )
    sequences = job("pack", make_documents(spark, texts), *options).collect()
    ids = np.stack([np.frombuffer(row.ids, "<u4") for row in sequences])
    encodings = Tokenizer.from_file(WORD_TOKENIZER).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.shape[1] == 64
    assert sorted(ids[ids != pad_id]) == sorted(
        i for encoding in encodings for i in [*encoding.ids, 1]
    )


def test_does_not_overwrite_existing_target(spark, tmp_path):
    folder = str(tmp_path / "documents")
    make_documents(spark, ["text"]).write.parquet(folder)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.run(spark, cli.parse_args(["scan-licenses", folder, "--to", folder]))
    assert collect_sorted_rows(spark.read.parquet(folder)) == [(0, "text")]


@pytest.mark.parametrize("share", ["books", "books=", "=3", "books=-1"])
def test_mix_rejects_malformed_shares(share):
    with pytest.raises(SystemExit):
        cli.parse_args(["mix", "documents", "--to", "mixed", "--share", share])


def test_decontaminate_removes_benchmark_spans_or_drops_documents(spark, job, tmp_path):
    items = table(spark, "item_id long, text string", [(7, "one two three four")])
    items.write.parquet(f"{tmp_path}/items")
    docs = make_documents(spark, ["Zero, one, two, three.", "one two"])
    options = "--benchmark", tmp_path / "items", "--window", 3
    assert collect_sorted_rows(job("decontaminate", docs, *options), "text") == [
        ("Zero.",),
        ("one two",),
    ]
    assert collect_sorted_rows(job("decontaminate", docs, *options, "--drop")) == [
        (1, "one two", 0, [])
    ]


def test_report_leaks_returns_counts_per_benchmark_item(spark, job, tmp_path):
    # The benchmark items are synthetic.
    make_documents(spark, ["one two three four", "five six"]).write.parquet(
        f"{tmp_path}/items"
    )
    docs = make_documents(spark, ["One, two, three!"] * 2)
    leaks = job("report-leaks", docs, "--benchmark", tmp_path / "items", "--window", 3)
    assert collect_sorted_rows(leaks, "n_words", "n_leaked", "n_documents") == [
        (2, 0, 0),
        (4, 3, 2),
    ]


def test_resample_selects_documents_similar_to_target_and_keeps_text(
    spark, job, tmp_path
):
    make_documents(spark, [generate_text(200, 3)]).write.parquet(f"{tmp_path}/target")
    docs = make_documents(spark, [generate_text(200, seed) for seed in range(10)])
    sampled = job("resample", docs, "--target", tmp_path / "target", "--percent", 10)
    assert collect_sorted_rows(sampled, "text", "rank") == [(generate_text(200, 3), 1)]


def test_fill_in_middle_splits_on_lines_and_uses_custom_sentinels(spark, job):
    options = (
        "--unit",
        "line",
        "--percent",
        100,
        "--spm-percent",
        0,
        "--sentinels",
        *"^$|",
    )
    examples = job("fill-in-middle", make_documents(spark, ["one line"] * 30), *options)
    assert {row.text for row in examples.collect()} == {
        "^one line$|",
        "^$one line|",
        "^$|one line",
    }
