"""Tests for license detection by sentence content and order. All copyright holders are fictional."""

import pytest

from riskloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

_BSD_PERMISSION = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
_BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
_BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
_BSD_ENDORSEMENT_CLAUSE = " * 3. The name of Acme Inc. may not be used to endorse or promote products derived from this software.\n"
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS".
"""
_GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of the License, or (at your option)
# any later version.
"""

CASES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    "mit by name": ("Released under the MIT Licence.", ["MIT"], "permissive"),
    "mit in full": (
        f"Copyright (c) 2020 Acme. All rights reserved.\n\n{_MIT}",
        ["MIT"],
        "permissive",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "gpl or later": (_GPL.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    "lgpl": (_GPL.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    "short gpl": ("Distributed under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    "tag": (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main() {}",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "non-commercial": (
        "Licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "reserved": (
        "© 2021 Acme. ALL RIGHTS RESERVED",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "three clauses": (
        _BSD_PERMISSION
        + _BSD_SOURCE_CLAUSE
        + _BSD_BINARY_CLAUSE
        + _BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        _BSD_PERMISSION + _BSD_SOURCE_CLAUSE + _BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        _BSD_PERMISSION + _BSD_BINARY_CLAUSE + _BSD_SOURCE_CLAUSE,
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    "foreign clause": (
        f"{_BSD_PERMISSION}{_BSD_SOURCE_CLAUSE} * Do no evil.\n{_BSD_BINARY_CLAUSE}",
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    "unheard of": (
        "Licensed under the Acme Friendly License.",
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    "two": (
        "Released under CC0 1.0. Maps are licensed under CC BY-SA 3.0",
        ["CC-BY-SA-3.0", "CC0-1.0"],
        "copyleft",
    ),
    "at the very end": (
        f"{generate_text(50_000, 1)}\nReleased under the MIT License",
        ["MIT"],
        "permissive",
    ),
    "bare apache": ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    "bare mit": ("Released under MIT.", ["MIT"], "permissive"),
    "bare bsd": ("Distributed under BSD-3-Clause.", ["BSD-3-Clause"], "permissive"),
    "bare gfdl": ("Available under GFDL 1.3.", ["GFDL-1.3-only"], "copyleft"),
    "denied": ("This file is not licensed under the MIT License.", [], "none"),
    "mentioned": (
        "She studied at MIT and wrote about the Apache License 2.0. Her driving licence is new.",
        [],
        "none",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    """Return the scan results for ``CASES``, followed by those for ``EDGE_CASE_TEXTS``."""
    result_df = scan_licenses(
        documents(
            spark, [*enumerate(text for text, *_ in CASES.values()), *EDGE_CASE_TEXTS]
        )
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    return result_df.collect()


@pytest.mark.parametrize(("place", "name"), list(enumerate(CASES)), ids=list(CASES))
def test_detects_licenses_and_category(scanned, place, name):
    assert (scanned[place].licenses, scanned[place].license_category) == CASES[name][1:]


def test_sentences_are_listed_in_order(scanned):
    assert scanned[2].license_sentences == [
        "Copyright",
        "AllRights",
        "MitPermission",
        "MitNotice",
        "AsIs",
    ]


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    verbs = (
        "Released",
        "Distributed",
        "Available",
        "Published",
        "Offered",
        "Modify\nit",
        "Covered",
        "Governed",
    )
    names = (
        "Apache 2.0",
        "MIT",
        "Expat",
        "new BSD",
        "BSD-2-Clause",
        "ISC",
        "EPL 2.0",
        "GFDL 1.3",
        "CC\nBY 4.0",
        "CC0",
    )
    texts = [f"{verb} under {name}." for verb in verbs for name in names]
    texts += [
        "Not released under MIT.",
        "[C] 1999 Acme",
        "Provided under CC_BY_SA 3.0",
        "This work is provided as is",
    ]
    docs_df = documents(
        spark, enumerate([*texts, *(text for text, *_ in CASES.values())])
    )
    rows_with_prefilter = scan_licenses(docs_df).collect()
    monkeypatch.setattr("riskloom.llm.licenses.CUES", ("",))
    assert scan_licenses(docs_df).collect() == rows_with_prefilter


def test_edge_case_rows_have_no_licenses(scanned):
    assert [(*row[:2], *row[-3:]) for row in scanned[len(CASES) :]] == [
        (*row, [], [], "none") for row in EDGE_CASE_TEXTS
    ]
