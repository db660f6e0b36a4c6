import textwrap
from pathlib import Path

import pytest

from staycast.llm import queries
from staycast.llm.license_texts import FULL_TEXT_DIGESTS, FULL_TEXTS
from staycast.llm.licenses import build_license_catalog, scan_licenses
from staycast.operators.sizing import local_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    uses_python_udf,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_normalized_variants_but_not_modified_terms(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    apache_comment = textwrap.indent(textwrap.fill(FULL_TEXTS["Apache-2.0"], 50), " * ")
    # The copyright holders are fictional.
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ann Example\r\n{mit}": (
            ["MIT"],
            True,
        ),
        textwrap.fill(mit.upper().replace("SUBLICENSE", "SUB-LICENCE"), 31): (
            ["MIT"],
            True,
        ),
        "© 1999 Acme"
        + bsd.replace("HOLDER", "OWNER").replace("1.", "(a)"): (["BSD-3-Clause"], True),
        f"code\n/*\n * Copyright 2030 Acme\n{apache_comment}\n */\nmore": (
            ["Apache-2.0"],
            False,
        ),
        f"{generate_text(1)}\n// SPDX-License-Identifier: MPL-2.0": (
            ["MPL-2.0"],
            False,
        ),
        "licenced under the GPL, v3\nReleased under MIT": (["GPL-3.0", "MIT"], False),
        mit.replace("free of charge", "for a fee"): ([], False),
        mit + "It shall be used for good only.": ([], False),
        "This is not released under the MIT License.": ([], False),
        **{text: ([], False) for text in EDGE_CASE_TEXTS},
    }
    rows = sorted(scan_licenses(documents(spark, list(cases))).collect())
    assert [(row.licenses, row.whole_text) for row in rows] == list(cases.values())
    assert [(row.first_line, row.category) for row in rows[3:7]] == [
        (3, "permissive"),
        (4, "copyleft"),
        (0, "copyleft"),
        (None, None),
    ]


def test_custom_catalog_with_null_ids_and_duplicate_rows(spark):
    catalog_rows = [
        ("House", "internal", "Staff only & guests."),
        ("Blank", "permissive", None),
    ]
    catalog = build_license_catalog(
        local_table(
            spark, catalog_rows, "license_id string, category string, text string"
        )
    )
    docs_df = documents(
        spark, ["STAFF ONLY and guests", "STAFF ONLY and guests", None], [None, None, 1]
    )
    actual = [
        (row.doc_id, row.category) for row in scan_licenses(docs_df, catalog).collect()
    ]
    assert sorted(actual, key=str) == [(1, None), (None, "internal")]
    assert scan_licenses(docs_df.limit(0), catalog).count() == 0


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence texts"
)
def test_stored_digests_match_published_license_texts(spark):
    filenames = (
        name.removesuffix(".0") if "GPL" in name else name for name in FULL_TEXT_DIGESTS
    )
    docs_df = documents(
        spark, [(SYSTEM_LICENSES / name).read_text() for name in filenames]
    )
    rows = sorted(scan_licenses(docs_df).collect())
    assert [row.digest for row in rows if row.whole_text] == list(
        FULL_TEXT_DIGESTS.values()
    )


def test_query_detects_all_license_notices(spark, odd_corpus):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    result_df = queries.license_matches(spark, odd_corpus)
    expected = {
        row["doc_id"]: sorted(
            {
                notices[line]
                for line in (row["text"] or "").split("\n")
                if line in notices
            }
        )
        for row in read_rows(odd_corpus, "documents")
    }
    assert not uses_python_udf(result_df)
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
