"""Test license detection from notices and license files, and inheritance by subdirectories. All files are synthetic."""

import math
import random
import re
import textwrap

import pytest

from crewbrief.llm.license_templates import TEMPLATES
from crewbrief.llm.licenses import UNKNOWN_LICENSE, scan_licenses


def full_license_text(spdx_id, prefix=""):
    headers = (text for spdx, text in TEMPLATES if spdx == spdx_id and len(text) < 2000)
    license_text = " ".join(max(headers, key=len).split())
    lines = [
        "Copyright (c) 2031 Example Authors. All rights reserved.",
        "",
        *textwrap.wrap(license_text, 70),
    ]
    return "\n".join(prefix + line for line in lines)


def make_files_df(spark, rows):
    return spark.createDataFrame([row[:2] for row in rows], "path string, text string")


def test_uses_cosine_similarity_and_applies_root_license_to_all_files(spark):
    templates = [("One", "alpha beta"), ("Two", "alpha gamma")]
    result_df = scan_licenses(
        make_files_df(spark, [("LICENSE", "Alpha beta delta"), ("x/y", "")]), templates
    )
    # The squared weight is ln(2) ** 2 for the term shared by both licenses and ln(3) ** 2 for all other terms.
    cosine = ((0.480453 + 1.206949) / (0.480453 + 2 * 1.206949)) ** 0.5
    expected = ("One", pytest.approx(cosine, abs=1e-5))
    assert [(row.license, row.similarity) for row in result_df.collect()] == [
        expected
    ] * 2


# Maps a file's notice to its expected license when the root license is MIT.
NOTICES = {
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
    "Attribution-NonCommercial-ShareAlike 4.0": "CC-BY-NC-SA-4.0",
    "This code is GPLv3.": "GPL-3.0",
    "SPDX-License-Identifier: BSD-4-Clause": "BSD-4-Clause",
    "SPDX-License-Identifier: BSD-1-Clause": UNKNOWN_LICENSE,
    "SPDX-License-Identifier: BUSL-1.1": UNKNOWN_LICENSE,
    "SPDX-License-Identifier: SSPL-1.0": UNKNOWN_LICENSE,
    "Proprietary and confidential. Ask before use. Copyright 2020 Foo.": UNKNOWN_LICENSE,
    "CC BY-NC-SA 3.0": UNKNOWN_LICENSE,
    "Mozilla Public License Version 1.1": UNKNOWN_LICENSE,
    "Copyright 2020 Foo": "MIT",
    "This is by ND.": "MIT",
}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
