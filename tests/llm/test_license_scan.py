"""Tests for license detection. Copyright holders and modified terms are synthetic."""

import textwrap

from spendcast.llm.license_catalogue import LICENSE_TEXTS
from spendcast.llm.license_scan import scan_licenses
from tests.comparing import rows_of
from tests.llm.corpora import make_documents, make_random_text, table

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
MIT_IN_BLOCK_COMMENT = textwrap.indent(textwrap.fill(MIT.upper(), 23), " * ").replace(
    "\n", "\r\n"
)
MIT_SPELLING_VARIANT = MIT.replace("sublicense", "sub-licence").replace(
    "NONINF", "NON-INF"
)
BSD_BULLET_VARIANT = (
    BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER OR", "OWNER OR")
)

# Each case is (text, license matching the full text, all licenses detected in the text).
CASES = [
    *((text, name, [name]) for name, text in LICENSE_TEXTS.items()),
    (f"MIT License\n\nCopyright (c) 2020-2024 Nobody Ltd\n\n{MIT}", "MIT", ["MIT"]),
    (MIT_IN_BLOCK_COMMENT, "MIT", ["MIT"]),
    (MIT_SPELLING_VARIANT.replace(" and ", " & "), "MIT", ["MIT"]),
    (
        f"© 1999 Someone\nAll rights reserved.\n\n{BSD_BULLET_VARIANT}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (f"{MIT} The Software shall not be sold.", None, []),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{make_random_text(1, 40_000)}\nreleased under the mit licence", None, ["MIT"]),
    (
        f"x\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n# SPDX-License-Identifier: ISC",
        None,
        ["ISC", "MPL-2.0"],
    ),
    ("It is not licensed under the MIT License.", None, []),
    ("Copyright 2024 Someone", None, []),
    ("", None, []),
    (None, None, []),
]


def test_matching_ignores_formatting_but_rejects_modified_terms(spark):
    scanned = scan_licenses(
        make_documents(spark, enumerate(text for text, *_ in CASES))
    )
    assert rows_of(scanned, "doc_id", "license", "licenses", "has_license") == [
        (doc_id, full_match, licenses, bool(licenses))
        for doc_id, (_, full_match, licenses) in enumerate(CASES)
    ]


def test_custom_catalogue_with_null_and_duplicate_doc_ids(spark):
    catalogue_rows = [
        ("B", "Use it."),
        ("A", "USE IT"),
        ("A", "use it"),
        ("C", None),
        (None, "other"),
    ]
    docs = make_documents(
        spark, [*[(1, "use, it")] * 2, (1, "other"), (None, "Use it"), (2, "")]
    )
    scanned = scan_licenses(
        docs, table(spark, catalogue_rows, "license string, text string")
    )
    expected = [(None, "A"), (1, None), (1, "A"), (1, "A"), (2, None)]
    assert rows_of(scanned, "doc_id", "license") == expected


def test_empty_input_returns_no_rows(spark):
    assert rows_of(scan_licenses(make_documents(spark, []))) == []
