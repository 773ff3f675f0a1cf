"""Tests for license detection and the deviations it allows from the catalog text. Copyright holders are fictional."""

import textwrap
from importlib import resources

from gridtally.llm import jobs
from gridtally.llm.license_texts import ALL_RIGHTS_RESERVED, get_known_license_texts
from gridtally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_prose,
    uses_python_workers,
    stored,
    table,
)
from tests.results import collect_by_key

LICENSE_TEXTS = dict(reversed(get_known_license_texts()))
SAMPLE_NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_each_catalog_text_matches_only_its_own_license(spark):
    catalog = dict(enumerate(get_known_license_texts()))
    docs_df = documents(spark, {doc_id: text for doc_id, (_, text) in catalog.items()})
    assert collect_by_key(scan_licenses(docs_df), "doc_id", "licenses") == {
        doc_id: [name] for doc_id, (name, _) in catalog.items()
    }


def test_ignores_formatting_spelling_and_copyright_lines_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    bulleted_bsd = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER\nOR")
        .replace(" and ", " & ")
    )
    commented_mit = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sub-licence").upper(), 50), " * "
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n{mit}",
            [("text", 1, "MIT")],
        ),
        (
            f"/*\n * © Nobody\n{commented_mit}\n */",
            [("paragraph", 2, "MIT"), ("text", 1, "MIT")],
        ),
        (
            f"Copyright 1999-2031, Nobody\nAll rights reserved.\n{bulleted_bsd}",
            [("text", 1, "BSD-3-Clause")],
        ),
        (
            "Intro\n\nThis project is distributed\nunder the GNU GPLv3.\n\nMore",
            [("paragraph", 2, "GPL-3.0")],
        ),
        ("code()\n// SPDX-License-Identifier: MPL-2.0", [("line", 2, "MPL-2.0")]),
        (mit.replace("without restriction", "with restriction"), []),
        (f"{mit}The Software shall be used for Good.", []),
        ("This is not licensed under the MIT License.", []),
    ]
    docs_df = documents(spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)})
    assert collect_by_key(scan_licenses(docs_df), "doc_id", "matches") == {
        doc_id: matches for doc_id, (_, matches) in enumerate(cases)
    }


def test_job_detects_all_notices_without_python_workers(spark, medium_extract):
    expected = {
        doc_id: sorted(
            {
                SAMPLE_NOTICES[line]
                for line in text.split("\n")
                if line in SAMPLE_NOTICES
            }
        )
        for doc_id, text in stored(
            medium_extract, "documents", "doc_id", "text"
        ).items()
    }
    result_df = jobs.license_scan(spark, medium_extract)
    assert not uses_python_workers(result_df)
    assert any(expected.values())
    assert collect_by_key(result_df, "doc_id", "licenses") == expected


def test_job_detects_full_text_of_long_licenses(spark, tmp_path):
    names = "Apache-2.0 CC-BY-3.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0".split()
    license_dir = resources.files("gridtally.llm") / "license_files"
    full_texts = {
        name: (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in names
    }
    apache = full_texts["Apache-2.0"]
    cases = [(text, [name]) for name, text in full_texts.items()] + [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"),
            ["Apache-2.0"],
        ),
        (apache.partition("APPENDIX")[0], ["Apache-2.0"]),
        (textwrap.indent(full_texts["MPL-2.0"].upper(), "# "), ["MPL-2.0"]),
        (full_texts["MPL-2.0"].replace("royalty-free", "paid"), []),
    ]
    docs_df = documents(spark, {doc_id: text for doc_id, (text, _) in enumerate(cases)})
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_key(
        jobs.license_scan(spark, str(tmp_path)), "doc_id", "licenses"
    )
    assert actual == {doc_id: licenses for doc_id, (_, licenses) in enumerate(cases)}


def test_custom_license_folder_extends_built_in_catalog(spark, tmp_path):
    terms = f"{generate_prose(4, 'grant')}\n\n{generate_prose(4, 'warranty')}\n"
    (tmp_path / "licenses").mkdir()
    (tmp_path / "licenses" / "House-1.0.txt").write_text(
        f"Copyright <year> <owner>\n\n{terms}"
    )
    texts = {
        1: f"Copyright 2031 Nobody\n{textwrap.fill(terms, 40)}",
        2: LICENSE_TEXTS["MIT"],
        3: generate_prose(4, "grant"),
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.license_scan(spark, str(tmp_path), str(tmp_path / "licenses"))
    assert collect_by_key(result_df, "doc_id", "licenses") == {
        1: ["House-1.0"],
        2: ["MIT"],
        3: [],
    }


def test_handles_edge_case_rows_with_custom_catalog(spark):
    entries = [
        ("Long", LONG_TEXT),
        ("B", generate_prose(6, 7)),
        ("A", generate_prose(6, 7)),
        ("A", generate_prose(6, 7)),
    ]
    entries += [("Blank", "..."), ("Null", None), (None, generate_prose(6, 1))]
    result_df = scan_licenses(
        make_edge_case_documents(spark),
        table(spark, entries, "license_id string, text string"),
    )
    assert collect_by_key(result_df, "doc_id", "licenses") == dict.fromkeys(
        [1, 2, 3, 4, 5, 8], []
    ) | {6: ["Long"], 7: ["A", "B"]}


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, {})).isEmpty()
