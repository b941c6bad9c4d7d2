"""Sentence patterns and matching rules for common licences.

Ambiguous text is intended to resolve to the less permissive interpretation.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive for reuse in a training corpus.
LICENSE_CLASSES = (
    "none",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these once lowercased. Others are skipped.
KEYWORD_PATTERN = (
    "licen|copyright|©|rights|redistribut|permission|warrant|as is|public domain|commons"
    "|under|advertising|conditions|cc[ -]by|commercial|use only|purposes only|proprietary"
    "|prohibited|not evil"
)

# Matches one operand of an SPDX expression, after the tag or the previous operand. A trailing
# exception is consumed, as it only relaxes the licence; any other addition is a separate operand.
SPDX_OPERAND = (
    r"(?:spdx-license-identifier:|\G(?!\A)[ \t)]*+\b(?:and|or|with)\b)"
    r"[ \t(]*+([\w.:+-]++)(?:[ \t]++with[ \t]++[\w.-]*(?:exception|note)[\w.-]*+)?"
)

# Verbs that introduce a licence grant.
_GRANT_VERBS = (
    "licen[sc]ed|released|distributed|available|published|provided|shared|modify it"
)

# A clause ends at this punctuation or at "but". A negation applies to the rest of its clause,
# unless "and" starts a new statement before the grant.
_IN_CLAUSE = r"(?:(?!\bbut\b)[^,;:()])"
_NEGATION = r"(?:\b(?:not|no|nor|none|nothing|never|neither|cannot)|n['’]t)\b"
_NEGATABLE_GRANT = rf"\b(?:(?:{_GRANT_VERBS})(?:\W+\w+){{0,2}}\W+under|subject to the terms|public domain|cc)\b"

# A past, planned or hypothetical grant gives no permissions, but its restrictions may still apply.
_PAST_OR_HYPOTHETICAL = r"\b(?:formerly|previously|originally|once|used to|will|would|might|should|whether)\b"
_CONDITIONS = (
    r"gpl|[me]pl\b|public\W+licen|artistic|\b(?:nc|nd|sa)\b|commercial|alike|deriv|only"
    r"|reserved|proprietary|commons.clause"
)
_AHEAD = rf"{_IN_CLAUSE}{{0,200}}?"
_PERMISSIVE_ONLY = (
    rf"(?:(?<=domain)|(?={_AHEAD}\b(?:mit|isc|bsd|apache|cc0?|commons)\b))"
    rf"(?!{_AHEAD}(?:{_CONDITIONS}))"
)


def _build_grant_after_pattern(trigger: str, condition: str = "") -> str:
    """Build a regex from ``trigger`` to the end of a clause whose grant satisfies ``condition``."""
    gap = rf"(?:(?!\band\b|{trigger}|{_NEGATABLE_GRANT}){_IN_CLAUSE})*+"
    return rf"{trigger}{gap}{_NEGATABLE_GRANT}{condition}{_IN_CLAUSE}*+"


# Replacements applied in order to a lowercased sentence. They remove grants that don't apply,
# strip punctuation and standardize spelling.
NORMALIZATIONS = (
    (_build_grant_after_pattern(_NEGATION), " denied "),
    (_build_grant_after_pattern(_PAST_OR_HYPOTHETICAL, _PERMISSIVE_ONLY), " denied "),
    (r"©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"^ | $", ""),
    (r"licenc", "licens"),
    (r"general public license", "gpl"),
    (r"(?:lesser|library) gpl", "lgpl"),
    (r"affero gpl", "agpl"),
    (r"free documentation license", "gfdl"),
    (r"\bgnu |as published by the free software foundation (?:either )?", ""),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons", "cc"),
    (r"attribution", "by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv\w*", "nd"),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
)

_GRANT = (
    rf"(?:(?:{_GRANT_VERBS})(?: \w+){{0,2}} under|subject to the terms of|spdx license identifier"
    r"|^license)"
)

# Words that occur in a list of licences. Only these may appear between a grant and a licence name.
_LICENSE_LIST_WORD = (
    r"(?:the|an?|terms|conditions|of|and|or|either|both|licenses?|only|later|\d+"
    r"|mit|isc|bsd|clause|apache|artistic|[me]pl|[al]?gpl|gfdl)\b"
)
_GRANT_PREFIX = rf"{_GRANT}(?: {_LICENSE_LIST_WORD}){{0,20}}? "

# Lookahead that distinguishes a licence name from other uses, such as MIT the university.
_AS_LICENSE = rf"(?= licenses?\b|$| (?:and|or) {_LICENSE_LIST_WORD})"


def _build_versioned_pattern(name: str, version: str) -> str:
    """Build a regex for a grant with ``version`` either after or just before the licence name."""
    name_then_version = rf"{name}(?: {name})?(?: license)?(?: \d(?: \d)? or)? {version}"
    return _GRANT_PREFIX + rf"(?:{name_then_version}|{version}(?: 0)? of the {name})"


def _build_creative_commons_pattern(terms: str) -> str:
    """Build a regex for Creative Commons restrictions, which apply with or without a grant."""
    return rf"cc by {terms}(?! nd\b| sa\b)"


# Maps each sentence ID to a regex over the normalized sentence.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "reserved": r"all rights reserved",
    "as_is": r"(?:is provided|is distributed on an)(?: \w+){0,8}? as is",
    # Clauses of short licences and standard headers.
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"be used to endorse or promote products",
    "apache_compliance": r"use this file except in compliance with the license",
    "free_software": r"is free software you can redistribute it",
    "dedication": r"(?:released into|dedicated to|placed in|work is in) the public domain",
    # First and last sentences of long licences.
    "apache2_title": r"apache license 2 0 january 2004",
    "gpl2_title": r"gpl 2 june 1991",
    "gpl3_title": r"gpl 3 29 june 2007",
    "agpl3_title": r"agpl 3 19 november 2007",
    "lgpl2_title": r"lgpl 2 1 february 1999",
    "lgpl3_title": r"lgpl 3 29 june 2007",
    "mpl2_title": r"^mpl 2 0$",
    "artistic_intent": r"state the conditions under which a package may be copied",
    "cc0_title": r"^cc legal code$",
    "cc0_waiver": r"waives abandons and surrenders all of affirmer s copyright",
    "end_of_terms": r"end of terms and conditions",
    "sample_copyright": r"copyright c year name of author",
    "lgpl3_proxy": r"choose that version for the library",
    "mpl2_exhibit": r"is incompatible with secondary licenses as defined by the mpl 2 0",
    # Grants that refer to a licence by name.
    "mit": _GRANT_PREFIX + "mit" + _AS_LICENSE,
    "isc": _GRANT_PREFIX + "isc" + _AS_LICENSE,
    "bsd2": _GRANT_PREFIX + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3": _GRANT_PREFIX + r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache2": _build_versioned_pattern("apache(?: software)?", "2"),
    "artistic2": _build_versioned_pattern("artistic", "2"),
    "epl1": _build_versioned_pattern("epl", "1"),
    "epl2": _build_versioned_pattern("epl", "2"),
    "mpl2": _build_versioned_pattern("mpl", "2"),
    "agpl3": _build_versioned_pattern("agpl", "3"),
    "lgpl2": _build_versioned_pattern("lgpl", "2 1"),
    "lgpl3": _build_versioned_pattern("lgpl", "3"),
    "gpl2": _build_versioned_pattern("gpl", "2"),
    "gpl3": _build_versioned_pattern("gpl", "3"),
    "or_later": r"or (?:at your option )?(?:any )?later",
    "cc0": _GRANT_PREFIX + r"cc ?(?:0|zero)",
    "cc_by": _GRANT_PREFIX + r"cc by(?! nc| nd| sa)|cc by [1-4] [05]",
    "cc_by_sa": _build_creative_commons_pattern("sa"),
    "cc_by_nd": _build_creative_commons_pattern("nd"),
    "cc_by_nc": _build_creative_commons_pattern("nc"),
    "cc_by_nc_sa": _build_creative_commons_pattern("nc sa"),
    "cc_by_nc_nd": _build_creative_commons_pattern("nc nd"),
    # Riders that restrict the accompanying licence, and proprietary notices.
    "commons_clause": r"commons clause",
    "limited_use": (
        r"for (?:nc|academic|research|personal|evaluation)(?: \w+){0,3}? (?:use|purposes) only"
        r"|only for (?:nc|academic|research|personal|evaluation) (?:use|purposes)"
        r"|(?:not(?: be used| licensed)? for(?: any)?|no) commercial (?:use|purposes?)"
        r"|commercial use (?:is )?(?:strictly )?(?:prohibited|forbidden|not allowed|not permitted)"
        r"|commercial use requires|used for good not evil|no (?:nuclear|military) license"
    ),
    "proprietary": (
        r"proprietary and confidential|confidential and proprietary|is now proprietary"
        r"|unauthori[sz]ed (?:copying|reproduction|distribution)(?: \w+){0,12}? prohibited"
    ),
    # An additional licence in a list that matches none of the above.
    "unknown_too": (
        _GRANT_PREFIX
        + r"(?:and|or) (?:(?:the )?(?:[al]?gpl|[me]pl)\b(?!(?: license)? \d)"
        rf"|the (?!{_LICENSE_LIST_WORD}|cc|new bsd|simplified bsd)(?:\w+ ){{1,4}}license)"
    ),
}

# A sentence that matches UNKNOWN_GRANT and has no IDs other than these grants an unknown licence.
GENERIC_SENTENCES = ("copyright", "reserved", "free_software", "or_later")
UNKNOWN_GRANT = (
    _GRANT
    + r"(?: \w+){0,12}? (?:license|[al]?gpl|gfdl|[me]pl|bsd)\b|spdx license identifier"
)


class LicenseRule(NamedTuple):
    """A rule that identifies a licence by the ordered sentence IDs in ``sentences``.

    ``name?`` marks an optional sentence, and ``...`` is a wildcard for the body of a long licence.
    """

    license: str
    license_class: str
    sentences: str


def _build_rules(
    license_class: str, sequences: dict[str, list[str]]
) -> list[LicenseRule]:
    return [
        LicenseRule(name, license_class, seq)
        for name in sequences
        for seq in sequences[name]
    ]


def _build_gnu_text_sequences(sentence_id: str) -> list[str]:
    """Return the sequences for a full GNU licence, with and without the how-to-apply appendix."""
    terms = f"{sentence_id}_title ... end_of_terms"
    return [f"{terms} ... sample_copyright free_software {sentence_id} or_later", terms]


def _build_gnu_grant_sequences(
    license_id: str, sentence_id: str
) -> dict[str, list[str]]:
    header = f"reserved? free_software {sentence_id}"
    return {
        f"{license_id}-or-later": [f"{header} or_later", f"{sentence_id} or_later"],
        f"{license_id}-only": [header, sentence_id, f"{sentence_id}_title"],
    }


# A rule consumes the sentences it matches, so full texts come first and longer rules precede their
# prefixes. Only a full header consumes a preceding "all rights reserved".
RULES = (
    *_build_rules(
        "copyleft",
        {
            "LGPL-3.0-only": ["lgpl3_title ... lgpl3_proxy"],
            "LGPL-2.1-only": _build_gnu_text_sequences("lgpl2"),
            "AGPL-3.0-only": _build_gnu_text_sequences("agpl3"),
            "GPL-2.0-only": _build_gnu_text_sequences("gpl2"),
            "GPL-3.0-only": _build_gnu_text_sequences("gpl3"),
            "MPL-2.0": ["mpl2_title ... mpl2_exhibit"],
        },
    ),
    *_build_rules(
        "permissive",
        {
            "Apache-2.0": [
                "apache2_title ... end_of_terms",
                "reserved? apache2 apache_compliance",
                "apache2",
            ],
            "BSD-4-Clause": [
                "reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?"
            ],
            "BSD-3-Clause": [
                "reserved? bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
                "bsd3",
            ],
            "BSD-2-Clause": [
                "reserved? bsd_grant bsd_source bsd_binary as_is?",
                "bsd2",
            ],
            "MIT": ["reserved? mit_grant mit_notice as_is?", "mit"],
            "MIT-0": ["reserved? mit_grant as_is"],
            "ISC": ["reserved? isc_grant as_is", "isc"],
            "CC0-1.0": ["cc0_title ... cc0_waiver", "cc0"],
            "CC-BY": ["cc_by"],
            "Public-Domain": ["dedication"],
        },
    ),
    *_build_rules(
        "copyleft",
        {
            **_build_gnu_grant_sequences("AGPL-3.0", "agpl3"),
            **_build_gnu_grant_sequences("LGPL-2.1", "lgpl2"),
            **_build_gnu_grant_sequences("LGPL-3.0", "lgpl3"),
            **_build_gnu_grant_sequences("GPL-2.0", "gpl2"),
            **_build_gnu_grant_sequences("GPL-3.0", "gpl3"),
            "MPL-2.0": ["mpl2"],
            "EPL-1.0": ["epl1"],
            "EPL-2.0": ["epl2"],
            "Artistic-1.0": ["artistic_intent"],
            "Artistic-2.0": ["artistic2"],
            "CC-BY-SA": ["cc_by_sa"],
        },
    ),
    *_build_rules(
        "restricted",
        {
            "CC-BY-ND": ["cc_by_nd"],
            "CC-BY-NC": ["cc_by_nc"],
            "CC-BY-NC-SA": ["cc_by_nc_sa"],
            "CC-BY-NC-ND": ["cc_by_nc_nd"],
            "Commons-Clause": ["commons_clause"],
            "Limited-Use": ["limited_use"],
        },
    ),
    *_build_rules(
        "unknown",
        {
            "Unknown": [
                "unknown_grant",
                "unknown_too",
                "reserved? bsd_grant",
                "reserved? mit_grant",
                "reserved? isc_grant",
            ]
        },
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "reserved"),
    LicenseRule("Proprietary", "proprietary", "proprietary"),
)
