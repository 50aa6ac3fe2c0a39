import pyarrow as pa
import pytest

from millrace.llm.license_templates import NOTICES
from millrace.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

# Statements worded differently from every template, mapped to their expected license family.
HELD_OUT = {
    "This project is released under the MIT license, see COPYING.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0 (see the top folder)": "Apache",
    "Our code is distributed under the terms of the BSD 3-Clause License": "BSD",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The library is licensed under the GNU Lesser General\nPublic License.": "LGPL",
    "Server code: released under the GNU Affero General Public License v3": "AGPL",
    "Photos licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Photos licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos licensed under CC BY-NC-SA 4.0 unless noted.": "CC-BY-NC",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "He renewed his fishing license in Apache County.": None,
    "The rights of the general public are reserved for later.": None,
    "Licensed under the Frobnicate License.": None,
    "MIT researchers released a study.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 9)} the {generate_text(-n, 5)} of a {generate_text(n + 999, 9)} is."
        for n in range(300)
    ]
    return train_license_model(make_documents_df(spark, texts))


def confirmed(model, texts):
    findings = model.scan(pa.array(texts), 0.5, 0.75).to_pylist()
    return [
        [finding["family"] for finding in doc_findings if finding["confirmed"]]
        for doc_findings in findings
    ]


@pytest.mark.parametrize("padding", [0, 300])
def test_classifies_held_out_statements(model, padding):
    texts = [
        f"{generate_text(1, padding)} {text} {generate_text(2, padding)}"
        for text in HELD_OUT
    ]
    expected = {text: [family] if family else [] for text, family in HELD_OUT.items()}
    assert dict(zip(HELD_OUT, confirmed(model, texts))) == expected


def test_confirmation_requires_high_template_coverage(model):
    [notice] = NOTICES["MIT"]
    [full_match], [partial_match] = model.scan(
        pa.array([notice, notice[:110]]), 0.5, 0.75
    ).to_pylist()
    assert (full_match["family"], full_match["confirmed"]) == ("MIT", True)
    assert (partial_match["family"], partial_match["confirmed"]) == ("MIT", False)


def test_findings_report_paragraph_byte_offsets(spark, model):
    paragraphs = [
        "Première.\r\n",
        "Released under the MIT License.\n",
        "More.\n",
        "All rights reserved",
    ]
    [row] = scan_licenses(
        make_documents_df(spark, ["".join(paragraphs)]), model
    ).collect()
    excerpts = [
        row.text.encode()[finding.start : finding.end].decode()
        for finding in row.license_findings
    ]
    assert excerpts == paragraphs[1::2]
    assert row.licenses == ["MIT", "proprietary"] and row.license in row.licenses


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    scanned_df = scan_licenses(docs_df, train_license_model(docs_df))
    expected = [(row[0], "unknown", []) for row in EDGE_CASE_ROWS]
    assert_rows_equal(scanned_df.select("doc_id", "license", "licenses"), expected)
    # Skip the 60,000-word random document: it contains license terms by chance, and only the
    # template check rejects those false positives.
    assert scanned_df.filter("size(license_findings) > 0 AND doc_id >= 0").isEmpty()


def test_handles_empty_input(spark):
    model = train_license_model(make_empty_documents_df(spark))
    assert_rows_equal(scan_licenses(make_empty_documents_df(spark), model), [])
    assert confirmed(model, ["All rights reserved.", "\n", "Hello."]) == [
        ["proprietary"],
        [],
        [],
    ]
