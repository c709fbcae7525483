"""Common wordings of licence notices. The sentences around them are made up for the tests."""

from riffle.llm.licenses import scan_licenses

WORDINGS = {
    "gpl-3": [
        *[f"This {w} is licensed under the GNU General Public License version 3." for w in ("work", "program", "project", "software", "library")],
        "Released under the GNU GPL v3", "Distributed under version 3 of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0-only",
        "covered by the GNU General Public License (GPL), version 3",
    ],
    "gpl-2": ["The code is under the GNU General Public License, version 2 or later", "You may share it under the GPLv2."],
    "lgpl": ["This library is under the GNU Lesser General Public License version 3"],
    "apache-2": ["Distributed under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["This package is licensed under MIT", "Our code is released under the MIT License."],
    "mpl-2": ["This file is covered by the Mozilla Public License, version 2.0"],
    "bsd": ["Available under the BSD 3-Clause License"],
    "cc-by": ["The text is available under CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-sa": ["The text is available under CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0"],
    "": ["The GNU General Public License has many versions", "the general public got a license for version 3", "Apache helicopters, version 2"],
}


def test_wordings(spark):
    cases = [(text, label) for label, texts in WORDINGS.items() for text in texts]
    docs = spark.createDataFrame([(i, f"Some code. {text} More code.") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {cases[r["doc_id"]][0]: r["labels"] for r in scan_licenses(docs).collect()}
    assert got == dict(cases)
