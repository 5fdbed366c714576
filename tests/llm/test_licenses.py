"""Tests for license detection. The copyright holders and the in-house license are fictional."""

import textwrap
from hashlib import sha256

from driftwatch.llm import queries
from driftwatch.llm.known_licenses import TEXTS, long_texts
from driftwatch.llm.licenses import license_catalog, scan_licenses
from tests.compare import rows_of
from tests.llm.corpora import (
    corpus,
    load_example_texts,
    make_edge_case_rows,
    generate_prose,
)


def test_matches_formatting_and_spelling_variants_but_not_changed_wording(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    comment = textwrap.indent(textwrap.fill(mit, 47), " * ")
    spelling_variant = mit.replace("sublicense", "sub-licence").replace(
        "HOLDERS", "OWNERS"
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2031 Example Hollow\n{mit}", [("MIT", "text")]),
        (f"/* © Example Hollow\r\n{comment.upper()}\r\n */", [("MIT", "text")]),
        (spelling_variant.replace('"', "”").replace(" and ", " & "), [("MIT", "text")]),
        (bsd.replace("1. ", "* ").replace("2. ", "(b) "), [("BSD-3-Clause", "text")]),
        (
            f"{generate_prose(1, 30)}\n{TEXTS['MPL-2.0']}\n{generate_prose(2, 30)}",
            [("MPL-2.0", "paragraph")],
        ),
        (
            f"{generate_prose(1, 30)}\nLicenced under CC BY-SA 4.0!",
            [("CC-BY-SA-4.0", "line")],
        ),
        (
            "# SPDX-License-Identifier: ISC\nReleased under the MIT licence\nReleased under MIT",
            [("ISC", "line"), ("MIT", "line")],
        ),
        (mit.replace("free of charge", "for a fee"), []),
        ("Not released under the MIT License.", []),
    ]
    docs_df = corpus(spark, list(enumerate(text for text, _ in cases)))
    actual = scan_licenses(docs_df, license_catalog(spark)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.matches)) for row in actual] == [
        matches for _, matches in cases
    ]
    assert [row.is_license_text for row in actual] == [True] * 4 + [False] * 5
    assert actual[1].digest == actual[2].digest != actual[7].digest


def test_job_matches_long_licenses_but_not_partial_or_modified_texts(spark, tmp_path):
    texts = long_texts()
    assert {
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "MPL-2.0",
        "CC-BY-SA-4.0",
    } <= set(texts)
    apache = texts["Apache-2.0"]
    cases = [
        *texts.items(),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Example Hollow"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        ("", apache.replace("royalty-free", "paid")),
        ("", apache[: len(apache) // 2]),
    ]
    docs_df = corpus(spark, list(enumerate(text for _, text in cases)))
    docs_df.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_findings(spark, str(tmp_path))
    # The exhibit of MPL-1.1 has "All Rights Reserved." on a line of its own.
    overrides = {"MPL-1.1": "LicenseRef-All-Rights-Reserved,MPL-1.1"}
    expected = [
        (n, bool(name), overrides.get(name, name)) for n, (name, _) in enumerate(cases)
    ]
    assert rows_of(result_df, "doc_id", "is_license_text", "licenses") == expected


def test_custom_license_directory_extends_catalog(spark, tmp_path):
    for name in ("House-1.0", "House-1.1"):
        (tmp_path / f"{name}.txt").write_text(
            "Copyright <year>\nUse it\nwhilst it lasts."
        )
    (tmp_path / "Empty.txt").write_text("Copyright 2031 Example Hollow")
    docs_df = corpus(spark, {1: "USE IT WHILE IT LASTS", 2: "..."})
    result_df = scan_licenses(docs_df, license_catalog(spark, str(tmp_path)))
    assert rows_of(result_df, "doc_id", "licenses") == [
        (1, ["House-1.0", "House-1.1"]),
        (2, []),
    ]


def test_edge_case_rows_match_no_license_and_are_deduplicated(spark):
    catalog = license_catalog(spark)
    actual = scan_licenses(corpus(spark, make_edge_case_rows()), catalog).collect()
    assert len(actual) == len(set(make_edge_case_rows())) and not any(
        row.licenses for row in actual
    )
    assert {row.digest for row in actual if row.doc_id in (0, 1, 2)} == {
        sha256().hexdigest()
    }
    assert scan_licenses(corpus(spark, []), catalog).isEmpty()


def test_job_detects_license_notices_in_example_documents(spark, examples):
    texts = load_example_texts(examples)
    actual = dict(
        rows_of(queries.license_findings(spark, examples), "doc_id", "licenses")
    )
    notice = "Licensed under the Apache License, Version 2.0."
    expected = {doc_id for doc_id, text in texts.items() if notice in text.split("\n")}
    assert actual.keys() == texts.keys()
    assert (
        {doc_id for doc_id in actual if "Apache-2.0" in actual[doc_id]}
        == expected
        != set()
    )
