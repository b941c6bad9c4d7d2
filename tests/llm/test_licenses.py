"""Tests for license detection."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridmart.llm import license_catalog as catalog
from gridmart.llm.licenses import scan_licenses
from tests.llm import plain_licenses
from tests.llm.corpus import make_documents, collect_sorted_by_id, generate_text

BSD_GRANT = """/*
 * Copyright (c) 2001 Ada Ash. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = (
    " * 3. No name may be used to endorse or promote products without permission.\n"
)

GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 2.1 of the License, or
# (at your option) any later version."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""

RESERVED = "All rights reserved."
OWNED = "All-Rights-Reserved"
MIT_LIMITED = ["MIT", "Limited-Use"]
MIT_UNSOLD = ["MIT", "Commons-Clause"]

# Full license texts shipped with Debian-based systems; expected results are keyed by file name.
SYSTEM_LICENSE_FOLDER = Path("/usr/share/common-licenses")
EXPECTED_SYSTEM_LICENSES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "Artistic": ("Artistic-1.0", "copyleft"),
    "BSD": ("BSD-3-Clause", "permissive"),
    "CC0-1.0": ("CC0-1.0", "permissive"),
    "GPL-2": ("GPL-2.0-only", "copyleft"),
    "GPL-3": ("GPL-3.0-only", "copyleft"),
    "LGPL-2.1": ("LGPL-2.1-only", "copyleft"),
    "LGPL-3": ("LGPL-3.0-only", "copyleft"),
    "MPL-2.0": ("MPL-2.0", "copyleft"),
    "GPL-1": ("Unknown", "unknown"),
    "GFDL-1.2": ("Unknown", "unknown"),
}

CASES = [
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_GRANT + BINARY_CLAUSE + SOURCE_CLAUSE, ["Unknown"], "unknown"),
    (GNU_HEADER, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0+\nint main;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "subject to the terms of the Mozilla Public\nLicense, v. 2.0. If",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("menu | about |\nRELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "Licensed under the Apache License, Version 2.0. " * 2,
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Available under Creative Commons Attribution-ShareAlike 4.0.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0. Code is released under MIT.",
        ["MIT", "CC-BY-NC"],
        "restricted",
    ),
    (
        generate_text(100_000, 1) + ". © 2020. All rights reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("# License: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    ("Released under the GPL.", ["Unknown"], "unknown"),
    ("Distributed under the Alder Community License.", ["Unknown"], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("This is not currently licensed under the MIT License.", [], "none"),
    (
        "It isn't free. None of it is released under CC BY 4.0 or the ISC license.",
        [],
        "none",
    ),
    ("Not licensed under MIT but released under GPLv3.", ["GPL-3.0-only"], "copyleft"),
    (
        "It may not be sold and is licensed under CC BY-NC-SA.",
        ["CC-BY-NC-SA"],
        "restricted",
    ),
    ("This work was never released into the public domain.", [], "none"),
    (
        f"It was published under the auspices of MIT Press. {RESERVED}",
        [OWNED],
        "proprietary",
    ),
    ("The data was published under MIT supervision.", [], "none"),
    (
        f"Copyright 2020 Acme. {RESERVED} No copying. The font is released under the MIT License.",
        ["MIT", OWNED],
        "proprietary",
    ),
    (
        f"Copyright 2020 Ada Ash. {RESERVED}\n{APACHE_HEADER}",
        ["Apache-2.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: MIT AND EPL-2.0", ["MIT", "EPL-2.0"], "copyleft"),
    (
        "# SPDX-License-Identifier: (ISC OR Alder-1.0)\nor else",
        ["ISC", "Unknown"],
        "unknown",
    ),
    (
        "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Dual licensed under the MIT and GPL licenses.", ["MIT", "Unknown"], "unknown"),
    (
        "Released under the MIT License and the Alder Fair License.",
        ["MIT", "Unknown"],
        "unknown",
    ),
    ("Licensed under the GPL version 2, see section 3.", ["GPL-2.0-only"], "copyleft"),
    ("Distributed under version 3 of the GNU GPL.", ["GPL-3.0-only"], "copyleft"),
    ("Photo: J. Doe, CC BY-NC 4.0", ["CC-BY-NC"], "restricted"),
    (
        "Licensed under the MIT License for non-commercial use only.",
        MIT_LIMITED,
        "restricted",
    ),
    ("Released under MIT. Commercial use is prohibited.", MIT_LIMITED, "restricted"),
    (
        "Released under MIT. It shall be used for Good, not Evil.",
        MIT_LIMITED,
        "restricted",
    ),
    ("Released under MIT. Commercial use is welcome.", ["MIT"], "permissive"),
    (
        "The data may not be used for commercial purposes.",
        ["Limited-Use"],
        "restricted",
    ),
    (
        "Licensed under the MIT License with the Commons Clause.",
        MIT_UNSOLD,
        "restricted",
    ),
    ("SPDX-License-Identifier: MIT WITH Commons-Clause", MIT_UNSOLD, "restricted"),
    ("SPDX-License-Identifier: MIT WITH Alder-Rider", ["MIT", "Unknown"], "unknown"),
    (
        "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    (
        "Unauthorized copying of this file is strictly prohibited.",
        ["Proprietary"],
        "proprietary",
    ),
    (
        "Formerly licensed under MIT, it is now proprietary.",
        ["Proprietary"],
        "proprietary",
    ),
    ("The code will be released under the MIT License.", [], "none"),
    ("Ask whether it is licensed under the Apache License 2.0.", [], "none"),
    ("It was originally released under GPLv3.", ["GPL-3.0-only"], "copyleft"),
    ("The photos will be shared under CC BY-NC 4.0.", ["CC-BY-NC"], "restricted"),
    ("It will be distributed under the Alder License.", ["Unknown"], "unknown"),
    ("One day it might be released into the public domain.", [], "none"),
    ("Send me a cc by Friday.", [], "none"),
    ("They studied at MIT and have a driving licence.", [], "none"),
    *[("", [], "none")] * 2,
    (None, [], "none"),
]


def test_detects_licenses_from_ordered_sentence_matches(spark):
    docs = make_documents(spark, [text for text, _, _ in CASES])
    docs = docs.withColumns({"licenses": F.lit(1), "sequence": F.lit("mine")})
    rows = collect_sorted_by_id(scan_licenses(docs))
    assert [(row.licenses, row.license_class) for row in rows] == [
        case[1:] for case in CASES
    ]
    expected_sentences = [
        "copyright",
        "reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert rows[1].license_sentences == expected_sentences
    assert {row.sequence for row in rows} == {"mine"}


@pytest.mark.skipif(
    not SYSTEM_LICENSE_FOLDER.is_dir(), reason="this system ships no licence texts"
)
def test_full_license_text_matches_one_license_and_trailing_notice_is_detected(spark):
    texts = [
        (SYSTEM_LICENSE_FOLDER / name).read_text() for name in EXPECTED_SYSTEM_LICENSES
    ]
    texts_with_notice = [
        f"{text}\n\nThe pictures are ours. {RESERVED}" for text in texts
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents(spark, texts + texts_with_notice))
    )
    assert [(*row.licenses, row.license_class) for row in rows] == [
        *EXPECTED_SYSTEM_LICENSES.values(),
        *(
            (name, OWNED, "proprietary")
            for name, _ in EXPECTED_SYSTEM_LICENSES.values()
        ),
    ]


def test_shuffled_notices_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [text for text, _, _ in CASES if text and len(text) < 1000]
    parts += [
        BSD_GRANT,
        SOURCE_CLAUSE,
        BINARY_CLAUSE,
        ENDORSEMENT_CLAUSE,
        RESERVED,
        generate_text(5, 1) + ".",
        "It is not",
    ] * 3
    parts += [
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
        "END OF TERMS AND CONDITIONS",
    ] * 3
    texts = [
        "".join(
            rng.choice(parts) + rng.choice([" ", "\n", "\n\n"]) for _ in range(n % 9)
        )
        for n in range(600)
    ]
    rows = collect_sorted_by_id(scan_licenses(make_documents(spark, texts)))
    actual = [(row.license_sentences, row.licenses, row.license_class) for row in rows]
    assert actual == list(map(plain_licenses.scan, texts))
    assert {row.license_class for row in rows} == set(catalog.LICENSE_CLASSES)


def test_handles_very_long_negated_clauses(spark):
    texts = [
        f"It is not {generate_text(50_000, 1)} licensed under MIT",
        "not a licence " * 50_000,
    ]
    assert [
        row.licenses for row in scan_licenses(make_documents(spark, texts)).collect()
    ] == [[], []]


def test_rules_use_only_known_sentences_and_classes():
    used_sentences = {
        name.rstrip("?") for rule in catalog.RULES for name in rule.sentences.split()
    }
    assert used_sentences ^ set(catalog.SENTENCE_PATTERNS) == {
        "copyright",
        "unknown_grant",
        "...",
    }
    assert {rule.license_class for rule in catalog.RULES} < set(catalog.LICENSE_CLASSES)
