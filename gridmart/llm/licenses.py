"""Licence recognition by sentences and rules (German et al., 2010), in built-in functions.

A text is split into sentences. Those that sound legal are normalized and mapped to the identifiers
of known licence sentences. Ordered rules are then matched against that sequence of identifiers, so
line breaks, comment markers, case and spelling do not matter, whereas the order of clauses does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm import license_catalog as catalog
from gridmart.llm.expressions import let, text_or_empty
from gridmart.llm.frames import private
from gridmart.llm.license_catalog import LicenseRule

# Sentences end at closing punctuation (not in "v. 2"), before a list of terms, and at blank lines.
_SENTENCE_END = r"[.!?](?<![ ,]v\.)\s|:(?<=met:|conditions:)\s|\n[^\p{L}\p{N}\n]*+\n"

# The identifier of every sentence that is not known.
_OTHER = "other"

# What may stand between two sentences of a rule.
_GAP = f"(?: {_OTHER}| copyright){{0,2}}"

# Stands for the sentences that a rule has used up. The body of a licence can't reach across it.
_CONSUMED_MARKER = "-"
_BODY = f"[^{_CONSUMED_MARKER}]*?"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = catalog.SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = catalog.RULES,
) -> DataFrame:
    """Add the known ``license_sentences`` of each text, its ``licenses`` and its ``license_class``.

    Sentences are in text order, and licences distinct and in rule order. The class is the most
    restrictive one among them. "All rights reserved" above a full licence header is part of it and
    is not reported. Texts without a licence, null and empty ones included, get empty lists and the
    class ``none``. Rows are judged one by one, without a shuffle.
    """
    lowered = private("lowered")
    sequence = private("sequence")
    matched = private("matched")
    sounds_legal = F.col(lowered).rlike(catalog.KEYWORD_PATTERN)
    identifiers = F.when(sounds_legal, _match_sentence_ids(F.col(lowered), sentences))
    strictest = F.coalesce(F.array_max(F.col(matched)["strictness"]), F.lit(0))
    outcome = {
        "license_sentences": F.array_remove(sequence, _OTHER),
        "licenses": F.array_distinct(F.col(matched)["license"]),
        "license_class": F.lit(list(catalog.LICENSE_CLASSES))[strictest],
    }
    return (
        docs.withColumn(lowered, F.lower(text_or_empty()))
        .withColumn(sequence, identifiers.otherwise(F.array()))
        .withColumn(matched, _match_rules(F.col(sequence), rules))
        .withColumns(outcome)
        .drop(lowered, sequence, matched)
    )


def _match_sentence_ids(lowered: Column, sentences: Mapping[str, str]) -> Column:
    """A sentence has several identifiers if, say, a heading runs into it for lack of a period."""

    def known(normalized: Column) -> Column:
        places = (
            F.struct(
                F.regexp_instr(normalized, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentences.items()
        )
        found = F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))[
            "name"
        ]

        def or_unknown(names: Column) -> Column:
            names_none = F.forall(
                names, lambda name: name.isin(*catalog.GENERIC_SENTENCES)
            )
            grants = names_none & normalized.rlike(catalog.UNKNOWN_GRANT)
            unknown = F.when(grants, F.array_append(names, "unknown_grant"))
            return unknown.when(F.size(names) > 0, names).otherwise(
                F.array(F.lit(_OTHER))
            )

        return let(found, or_unknown)

    def identify(sentence: Column) -> Column:
        legal = F.when(
            sentence.rlike(catalog.KEYWORD_PATTERN),
            let(_normalize_sentence(sentence), known),
        )
        return legal.when(sentence.rlike(r"\p{L}"), F.array(F.lit(_OTHER))).otherwise(
            F.array()
        )

    # Each operand of an SPDX expression is a sentence of its own, so that none goes unnoticed.
    spelled_out = F.regexp_replace(
        lowered, catalog.SPDX_OPERAND, ". spdx license identifier $1. "
    )
    return F.flatten(F.transform(F.split(spelled_out, _SENTENCE_END), identify))


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, spelling in catalog.NORMALIZATIONS:
        sentence = F.regexp_replace(sentence, pattern, spelling)
    return sentence


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Try the rules in order on the sequence, blanking what each matches."""

    def state(rest: Column, matched: Column) -> Column:
        return F.struct(rest.alias("rest"), matched.alias("matched"))

    def apply(now: Column, rule: Column) -> Column:
        rest = F.regexp_replace(
            now["rest"], rule["pattern"], F.lit(f" {_CONSUMED_MARKER}")
        )
        used = state(rest, F.array_append(now["matched"], rule))
        return F.when(F.regexp_like(now["rest"], rule["pattern"]), used).otherwise(now)

    table = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(catalog.LICENSE_CLASSES.index(rule.license_class)).alias(
                    "strictness"
                ),
                F.lit(_build_sequence_pattern(rule)).alias("pattern"),
            )
            for rule in rules
        )
    )
    start = state(
        F.concat(F.lit(" "), F.array_join(identifiers, " ")), F.slice(table, 1, 0)
    )
    matched = F.aggregate(table, start, apply)["matched"]
    return F.when(F.size(identifiers) > 0, matched).otherwise(F.array())


def _build_sequence_pattern(rule: LicenseRule) -> str:
    """A regular expression over identifiers that each follow a space."""
    pattern, gap = "", ""
    for step in rule.sentences.split():
        sentence = rf" {step.rstrip('?')}\b"
        if step == "...":
            gap = _BODY
        elif step.endswith("?"):
            pattern += f"(?:{gap}{sentence})?" if gap else f"(?:{sentence}{_GAP})?"
        else:
            pattern, gap = pattern + gap + sentence, _GAP
    return pattern
