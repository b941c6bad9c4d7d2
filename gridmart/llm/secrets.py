"""Incremental secret scanning backed by a scan ledger, using only built-in Spark functions.

Each document version maps to a blob, identified by its content hash. The ledger records which rule
versions have been applied to each blob, along with their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, then joins all findings back to every row with that content.
The ledger stores secret kinds and offsets, never the secret values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.files import FileSystem
from gridmart.llm.expressions import (
    content_hash,
    let,
    text_or_empty,
    slices_outside_spans,
)
from gridmart.llm.frames import attach, create_empty_df, private, stored

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    The secret is the capturing ``group``, which must end the match; 0 is the whole match. Matches
    whose secret has fewer than ``min_length`` characters are dropped. No match may be empty.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's fingerprint. Any edit changes it, so the next run rescans all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

_KEY_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"

# Base64, with line breaks that may be JSON-escaped. The header lines of encrypted and
# OpenPGP keys add punctuation and a few single hyphens.
_KEY_TEXT = r"[A-Za-z0-9+/=\s\\:,.()]++"
_KEY_BODY = f"{_KEY_TEXT}(?:-{_KEY_TEXT}){{0,16}}+"

# Well-known formats: armored private keys, JSON web tokens, passwords in URLs and prefixed tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", f"-----BEGIN {_KEY_LABEL}{_KEY_BODY}-----END {_KEY_LABEL}"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4
    ),
    SecretRule("api_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
)

DEFAULT_RULES = (*GENERIC_RULES, *FORMAT_RULES)


class ScanLedger:
    """An append-only Parquet table with one row per blob and run that scanned it.

    Each row is self-contained: it lists the rule versions applied and their findings. Rows written
    by a failed run therefore remain valid, and duplicates written by two runs are counted once.
    Rows are never updated or deleted.
    """

    SCHEMA = (
        "blob binary, rule_versions array<string>, "
        "findings array<struct<rule_version: string, start: int, end: int>>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path

    def entries(self) -> DataFrame:
        if not FileSystem(self._spark, self._folder).glob("*.parquet"):
            return create_empty_df(self._spark, self.SCHEMA)
        return self._spark.read.schema(self.SCHEMA).parquet(self._folder)

    def record(self, entries_df: DataFrame) -> None:
        entries_df.write.mode("append").parquet(self._folder)


def scan_secrets(
    versions_df: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan the rows incrementally, update the ledger, and add a ``secrets`` column.

    Each row is one version of the document identified by ``doc_id``, which may be a number or a
    path. Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Secrets
    are sorted by start, then by rule order, and different kinds may overlap. Null and empty texts
    have no secrets. Duplicate rows are scanned once, and each receives the findings. Findings from
    rules not in ``rules`` stay in the ledger but are not reported.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    rules = tuple(dict.fromkeys(rules))
    ledger.record(
        _scan_blobs(_find_unscanned_blobs(versions_df, ledger.entries(), rules), rules)
    )

    blob_col = private("blob")
    findings_df = _get_current_findings(ledger.entries(), rules).withColumnRenamed(
        "blob", blob_col
    )
    hashed_df = versions_df.withColumn(blob_col, content_hash(text_or_empty()))
    joined_df = attach(hashed_df, findings_df, blob_col, "doc_id", "left").drop(
        blob_col
    )
    return joined_df.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_text(
    text: Column, secrets: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret with the placeholder, merging overlapping spans. Null stays null."""
    segments = let(
        F.split(text, ""), lambda characters: slices_outside_spans(characters, secrets)
    )
    redacted = F.array_join(
        F.transform(segments, lambda chars: F.array_join(chars, "")), placeholder
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def _find_unscanned_blobs(
    versions_df: DataFrame, ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob with pending ``rule_versions``, taking its text from one source document.

    Pending blobs are identified by content hash alone. If there are few, Spark can then fetch
    their texts without shuffling the rest.
    """
    blob_hash = content_hash(text_or_empty()).alias("blob")
    texts_df = versions_df.select(
        F.struct(blob_hash, "doc_id").alias("holder"), text_or_empty().alias("text")
    )
    blobs_df = texts_df.groupBy("holder.blob").agg(
        F.min("holder.doc_id").alias("doc_id")
    )
    scanned_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    pending_versions = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    scan_status_df = blobs_df.join(scanned_df, "blob", "left").select(
        F.struct("blob", "doc_id").alias("holder"),
        pending_versions.alias("rule_versions"),
    )
    pending_df = stored(scan_status_df.filter(F.size("rule_versions") > 0))
    pending_texts_df = texts_df.join(pending_df, "holder").dropDuplicates(["holder"])
    return pending_texts_df.select("holder.blob", "text", "rule_versions")


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return one ledger row for each, including blobs with no findings."""
    matches = F.concat(
        *(_find_matches(F.col("text"), F.col("rule_versions"), rule) for rule in rules)
    )
    exploded_df = blobs_df.select(
        "blob", "rule_versions", F.posexplode_outer(matches).alias("at", "match")
    )
    match_window = Window.partitionBy("blob", "match.rule_version").orderBy("at")
    offsets_df = exploded_df.withColumn(
        "end", F.sum("match.advance").over(match_window).cast("int")
    )
    start = (F.col("end") - F.col("match.length")).alias("start")
    finding = F.when(
        F.col("match.counts"), F.struct("match.rule_version", start, "end")
    )
    return offsets_df.groupBy("blob", "rule_versions").agg(
        F.collect_list(finding).alias("findings")
    )


def _find_matches(text: Column, pending_versions: Column, rule: SecretRule) -> Column:
    """Return the rule's matches, or an empty array if the rule is not pending.

    Spark does not expose match offsets, so each match stores its end relative to the end of the
    previous match.
    """

    def get_lengths(strings: Column, name: str) -> Column:
        return F.transform(strings, lambda string: F.length(string)).alias(name)

    def build_match(match: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            (match["gap"] + match["whole"]).alias("advance"),
            match["whole" if rule.whole_match else "secret"].alias("length"),
            (match["secret"] >= rule.min_length).alias("counts"),
        )

    match_lengths = F.arrays_zip(
        get_lengths(F.split(text, rule.pattern), "gap"),
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0), "whole"),
        get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), "secret"
        ),
    )
    should_scan = F.array_contains(pending_versions, rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(should_scan, F.transform(match_lengths, build_match)).otherwise(
        F.array()
    )


def _get_current_findings(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the sorted ``secrets`` of each blob that has findings for the given rules."""
    kinds = F.lit([rule.kind for rule in rules])
    rule_rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    findings_df = ledger_df.select("blob", F.inline("findings")).withColumn(
        "rank", rule_rank.cast("int")
    )
    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))

    def build_secret(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["rank"]).alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    secrets = F.transform(sorted_findings, build_secret).alias("secrets")
    return findings_df.filter("rank > 0").groupBy("blob").agg(secrets)
