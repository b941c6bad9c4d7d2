"""Tests for secret scanning and the scan ledger."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridmart.llm.secrets import (
    DEFAULT_RULES,
    ScanLedger,
    SecretRule,
    redact_text,
    scan_secrets,
)
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    table,
)

# All credentials in this file are fake test data and grant no access.
HEX = "0123456789abcdef"
ACCESS_KEY = "AKIA" + "X" * 14
TEXTS = [
    None,
    "",
    generate_text(50, 1),
    f'é\U0001f600 token = "{HEX}" und {ACCESS_KEY}',
    f"API_KEY': '{ACCESS_KEY}', Passwd:short, PASSWORD=long.enough+1/2=",
    f"token=abc.token = {'z' * 20} {HEX[1:]} {ACCESS_KEY[:-1]} {HEX.upper()} ſecret={'z' * 20}",
    "db://ada:made-up@host.example ghp_"
    + "x" * 36
    + " eyJ"
    + ".eyJ".join(["x" * 9] * 3),
    "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
    f"\U0001f600 {HEX} " * 20_000,
]

HEX_RULE = SecretRule("hex", "[0-9a-f]{16,}")
PIN_RULE = SecretRule("pin", r"pin (\d+)", group=1, min_length=4)


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanLedger(spark, str(tmp_path / "ledger"))


def test_spans_match_brute_force_and_are_redacted(spark, ledger):
    rows = [*enumerate(TEXTS), *[(99, HEX)] * 2, (None, HEX)]
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"secrets": F.lit(1), "blob": F.lit("mine")}
    )
    scanned_df = scan_secrets(docs, ledger)
    actual = collect_sorted_by_id(
        scanned_df.withColumn("clean", redact_text(F.col("text"), F.col("secrets")))
    )

    expected = [brute_force.find_secret_spans(text, DEFAULT_RULES) for _, text in rows]
    assert [row.secrets for row in actual] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        r.kind for r in DEFAULT_RULES
    }
    assert [row.clean for row in actual[:3]] == TEXTS[:3]
    assert actual[3].clean == 'é\U0001f600 token = "[REDACTED]" und [REDACTED]'
    assert actual[8].clean == "\U0001f600 [REDACTED] " * 20_000
    assert (actual[-1].clean, actual[-1].blob) == ("[REDACTED]", "mine")


def test_private_keys_are_fully_redacted_across_armor_formats(spark, ledger):
    def make_armored_key(label, *headers):
        lines = [
            f"-----BEGIN {label}-----",
            *headers,
            "bWFkZSB1cA==",
            f"-----END {label}-----",
        ]
        return "\n".join(lines)

    private_keys = [
        make_armored_key("PRIVATE KEY").replace("\n", r"\n"),
        make_armored_key(
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: AES-128-CBC,00FF",
            "",
        ),
        make_armored_key("PGP PRIVATE KEY BLOCK", "Version: Made up 1.0 (test)", ""),
    ]
    public_key = make_armored_key("PUBLIC KEY")
    scanned_df = scan_secrets(
        make_documents(spark, [f"{key}, {public_key}, {key}" for key in private_keys]),
        ledger,
    )
    redacted_df = scanned_df.select(redact_text(F.col("text"), F.col("secrets")))
    assert collect_sorted_rows(redacted_df) == [
        (f"[REDACTED], {public_key}, [REDACTED]",)
    ] * len(private_keys)


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def scan(file_versions, *rules):
        """Return (path, secrets) rows and the total number of (blob, rule version) pairs in the ledger."""
        scanned_df = scan_secrets(
            table(spark, "doc_id string, text string", file_versions), ledger, rules
        )
        pair_count = ledger.entries().select(F.explode("rule_versions")).count()
        return collect_sorted_rows(scanned_df, "doc_id", "secrets"), pair_count

    initial_rows = [("a", HEX), ("copy", HEX), ("b", "pin 1234")]
    expected = [
        ("a", [("hex", 0, 16)]),
        ("b", [("pin", 4, 8)]),
        ("copy", [("hex", 0, 16)]),
    ]
    assert scan(initial_rows, HEX_RULE, PIN_RULE) == (expected, 4)
    assert scan(initial_rows, HEX_RULE, PIN_RULE) == (expected, 4)

    updated_rows = [*initial_rows, ("a", "removed")]
    assert scan(updated_rows, HEX_RULE, PIN_RULE) == ([("a", []), *expected], 6)
    stricter_rule = replace(PIN_RULE, min_length=6)
    assert scan(updated_rows, HEX_RULE, stricter_rule) == (
        [("a", []), expected[0], ("b", []), expected[2]],
        9,
    )

    ledger.record(ledger.entries())
    assert scan(initial_rows, HEX_RULE, PIN_RULE) == (expected, 18)
