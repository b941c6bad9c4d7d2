"""Reference license scanner that applies the catalog with plain loops over sentences and rules."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import regex

from gridmart.llm import license_catalog as catalog

TAG = "spdx-license-identifier:"


def scan(text: str) -> tuple[list[str], list[str], str]:
    """Return the recognized sentences, licenses and license class of a text."""
    sequence = [
        name
        for sentence in _split_sentences(text.lower())
        for name in _extract_identifiers(sentence)
    ]
    recognized = [name for name in sequence if name != "other"]
    matched_rules = []
    for rule in catalog.RULES:
        for start in range(len(sequence)):
            if end := next(
                _iter_match_ends(sequence, start, rule.sentences.split()), None
            ):
                sequence[start:end] = ["used"] * (end - start)
                matched_rules.append(rule)
    classes = ["none", *(rule.license_class for rule in matched_rules)]
    licenses = dict.fromkeys(rule.license for rule in matched_rules)
    return recognized, list(licenses), max(classes, key=catalog.LICENSE_CLASSES.index)


def _split_sentences(text: str) -> list[str]:
    def expand_spdx(expression: regex.Match) -> str:
        return "".join(f". {TAG} {operand}. " for operand in expression.captures("id"))

    operand = r"[ (]*(?<id>[\w.:+-]+)(?: with [\w.-]*(?:exception|note)[\w.-]*)?"
    text = regex.sub(
        rf"{TAG}{operand}(?:[ )]+(?:and|or|with)\b{operand})*", expand_spdx, text
    )
    return regex.split(
        r"(?<![ ,]v)\.\s|[!?]\s|(?<=met|conditions):\s|\n[^\p{L}\p{N}\n]*\n", text
    )


def _extract_identifiers(sentence: str) -> list[str]:
    if not regex.search(catalog.KEYWORD_PATTERN, sentence):
        return ["other"] if any(map(str.isalpha, sentence)) else []
    for pattern, replacement in catalog.NORMALIZATIONS:
        sentence = regex.sub(pattern, replacement, sentence)
    matches = sorted(
        (match.start(), name)
        for name, pattern in catalog.SENTENCE_PATTERNS.items()
        if (match := regex.search(rf"\b(?:{pattern})\b", sentence))
    )
    names = [name for _, name in matches]
    if set(names) <= set(catalog.GENERIC_SENTENCES) and regex.search(
        catalog.UNKNOWN_GRANT, sentence
    ):
        names.append("unknown_grant")
    return names or ["other"]


def _iter_match_ends(
    sequence: list[str], pos: int, steps: list[str], started: bool = False
) -> Iterator[int]:
    """Yield the possible end positions for matching ``steps`` from ``pos``, in priority order."""
    if not steps:
        yield pos
        return
    step, *remaining = steps
    if step == "...":
        step, *remaining = remaining
        skips = range(len(list(takewhile("used".__ne__, sequence[pos:]))))
    else:
        fillers = list(
            takewhile(("other", "copyright").__contains__, sequence[pos : pos + 2])
        )
        skips = range(len(fillers) if started else 0, -1, -1)
    for skip in skips:
        if sequence[pos + skip : pos + skip + 1] == [step.rstrip("?")]:
            yield from _iter_match_ends(sequence, pos + skip + 1, remaining, True)
    if step.endswith("?"):
        yield from _iter_match_ends(sequence, pos, remaining, started)
