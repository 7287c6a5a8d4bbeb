import textwrap

import pyarrow as pa
import pytest

from caseloom.llm.frames import read_table
from caseloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from caseloom.llm.licenses import (
    MIN_SIMILARITY,
    UNRECOGNISED,
    TemplateIndex,
    scan_licenses,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support import assert_rows_equal, rows

FILES_SCHEMA = "doc_id long, path string, text string"
TEMPLATE_INDEX = TemplateIndex(TEMPLATES)
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def match_licenses(*texts):
    return TEMPLATE_INDEX.best_matches(pa.array(texts), MIN_SIMILARITY)[0].to_pylist()


def test_detects_every_template_in_wrapped_comment():
    comments = [
        textwrap.indent(textwrap.fill(template_text, 60), " * ")
        for _, template_text in TEMPLATES
    ]
    texts = [
        f"/* Copyright 2020 Some One\n{comment}\n */\n{prose(1)}"
        for comment in comments
    ]
    assert match_licenses(*texts) == [license_ for license_, _ in TEMPLATES]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("This project is licensed under the MIT License.", "MIT"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n", "GPL-3.0"),
        (LONGEST_TEMPLATES["GPL-2.0"].replace("This program", "Frobnicate"), "GPL-2.0"),
        (
            f"All rights reserved.\n\n{LONGEST_TEMPLATES['BSD-3-Clause'].replace('the copyright holder', 'Acme')}",
            "BSD-3-Clause",
        ),
        (f"{LONG_TEXT}. Licensed under CC BY-SA 4.0. {prose(2)}", "CC-BY-SA-4.0"),
        ("Licensed under the Frobnicate License, Version 2.0.", None),
        ("You may obtain a driving license at the age of 18.", None),
        ("The general public is free to use this work.", None),
    ],
    ids=range(8),
)
def test_matches_reworded_notices_without_false_positives(text, expected):
    assert match_licenses(text) == [expected]


def test_detects_sample_notices_without_false_positives(spark, sample_folder):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
    }
    license_by_phrase |= {
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    texts = [
        text for (text,) in rows(read_table(spark, sample_folder, "documents"), "text")
    ]
    declared = [
        {license_ for phrase, license_ in license_by_phrase.items() if phrase in text}
        for text in texts
    ]
    detected = match_licenses(*texts)
    assert all(
        license_ in names for license_, names in zip(detected, declared) if license_
    )
    assert sum(map(bool, detected)) >= 0.95 * sum(map(bool, declared)) > 0


def test_files_inherit_from_nearest_license_file(table):
    files = [
        ("LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "LICENSE", "license_file"),
        ("a/b/c/deep.py", prose(1), "MIT", "LICENSE", "inherited"),
        (
            "lib/COPYING.txt",
            LONGEST_TEMPLATES["GPL-3.0"],
            "GPL-3.0",
            "lib/COPYING.txt",
            "license_file",
        ),
        (
            "lib/LICENSE",
            "See the other file.",
            UNRECOGNISED,
            "lib/LICENSE",
            "license_file",
        ),
        ("./lib//x/y.c", None, "GPL-3.0", "lib/COPYING.txt", "inherited"),
        ("lib/own.c", "// SPDX-License-Identifier: ISC", "ISC", "lib/own.c", "notice"),
        ("library/license.py", prose(2), "MIT", "LICENSE", "inherited"),
        (
            "vendor/licence.md",
            "Ask us first.",
            UNRECOGNISED,
            "vendor/licence.md",
            "license_file",
        ),
        ("vendor/z.js", "", UNRECOGNISED, "vendor/licence.md", "inherited"),
        (None, prose(3), None, None, None),
    ]
    scanned = scan_licenses(
        table(FILES_SCHEMA, *((doc_id, *file[:2]) for doc_id, file in enumerate(files)))
    )
    assert_rows_equal(
        scanned.select("path", "license", "license_path", "origin"),
        [(file[0], *file[2:]) for file in files],
    )


def test_handles_edge_case_rows_and_conflicting_columns(table):
    files = with_conflicting_columns(
        table(
            FILES_SCHEMA,
            *((doc_id, "a/b.txt", text) for doc_id, text in EDGE_CASE_ROWS),
        ),
        "license",
        "folder",
    )
    assert_rows_equal(
        scan_licenses(files),
        [(doc_id, "a/b.txt", None, None, None, None) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert scan_licenses(table(FILES_SCHEMA)).count() == 0
