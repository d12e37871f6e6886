"""The licence scan, on notices that are made up for the tests and worded unlike the templates."""

from collections import Counter

import numpy as np
import pytest

from barloom.llm import license_templates, queries
from barloom.llm.licenses import (
    find_paragraph_spans,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    collect_by_id,
    make_numbered_documents,
    generate_text,
    add_constant_columns,
)
from tests.support import read_table_rows

LICENSE_NOTICES = {
    "Copyright 2031 Jo Doe. All rights reserved. Our parser is released under the MIT license.": "mit",
    " * This file is licensed under the Apache License,\n * Version 2.0; see NOTICE.": "apache",
    "The tool is distributed under the terms of the GNU General Public License, version 2.": "gpl",
    "This library is licensed under the GNU Lesser General Public License v2.1.": "lgpl",
    "Photos are licensed under CC BY-NC-SA 4.0 unless noted.": "cc-by-nc",
    "Articles here are licensed under CC BY 4.0!": "cc-by",
    "All content is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "(c) 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
UNMATCHED_TEXTS = [
    "My fishing license ran out under the old rules.",
    "Licensed under the Frobnicator Community License.",
    "Rights of the general public are reserved for a later chapter.",
    "An Apache helicopter flew over MIT.",
    generate_text(1, 500, per_line=500),
]


@pytest.fixture(scope="module")
def model():
    return train_license_model()


def test_finds_paragraph_spans():
    text = "One.\nTwo goes\non here. \r\n\n *\nlast"
    assert [text[start:end] for start, end in find_paragraph_spans(text)] == [
        "One.",
        "Two goes\non here.",
        "last",
    ]


def test_finds_notices_with_offsets_and_ignores_near_misses(spark, model):
    texts = [
        f"{generate_text(2, 30)}.\n{paragraph}\n\n{generate_text(3, 30)}"
        for paragraph in [*LICENSE_NOTICES, *UNMATCHED_TEXTS]
    ]
    actual = collect_by_id(
        scan_licenses(
            make_numbered_documents(
                spark, [*texts, f"{LONG_TEXT}.\n" + "\n\n".join(LICENSE_NOTICES)]
            ),
            model,
        )
    )
    expected = [[family] for family in LICENSE_NOTICES.values()] + [[]] * len(
        UNMATCHED_TEXTS
    )
    assert [actual[doc_id].licenses for doc_id in range(len(texts))] == expected
    assert [
        texts[doc_id][slice(*actual[doc_id].notices[0][:2])]
        for doc_id in range(len(LICENSE_NOTICES))
    ] == list(LICENSE_NOTICES)
    assert actual[len(texts)].licenses == sorted(LICENSE_NOTICES.values())


def test_probabilities_are_calibrated_on_held_out_examples(model):
    texts, families = zip(
        *license_templates.generate_examples(
            license_templates.templates(), 100, seed=99
        )
    )
    probabilities = model.probabilities(texts)
    accuracy = np.mean(
        np.array(model.classes)[probabilities.argmax(axis=1)] == families
    )
    assert accuracy > 0.97 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.02
    )
    assert probabilities[:, 0].mean() == pytest.approx(
        families.count("unknown") / len(families), abs=0.02
    )


def test_license_family_without_template_is_unconfirmed(spark):
    rows = [
        (f"Shared on kitchen table terms, edition {n}.", "kitchen") for n in range(30)
    ] + [(None, "kitchen")]
    model = train_license_model(
        spark.createDataFrame(rows, "text string, family string"), variations=20
    )
    (row,) = scan_licenses(
        make_numbered_documents(spark, ["Shared on kitchen table terms."]), model
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("kitchen", False)
    ] and not row.licenses


def test_detects_licenses_in_sample_corpus(spark, sample_dir):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU General",
        "mit": "MIT L",
        "proprietary": "rights res",
    }
    expected = {
        row["doc_id"]: ",".join(
            family for family, keyword in keywords.items() if keyword in row["text"]
        )
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_by_id(queries.document_licenses(spark, sample_dir))
    assert all(
        actual[doc_id].license == "unknown"
        for doc_id in expected
        if not expected[doc_id]
    )
    assert (
        np.mean(
            [
                actual[doc_id].licenses == expected[doc_id]
                for doc_id in expected
                if expected[doc_id]
            ]
        )
        > 0.95
    )


def test_handles_edge_cases_and_column_name_collisions(spark, odd_docs, model):
    result = scan_licenses(add_constant_columns(odd_docs, "notices", "licenses"), model)
    expected = Counter(
        (doc_id, len(list(find_paragraph_spans(text or ""))), ())
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert collect_row_counts(result, "doc_id", "n_paragraphs", "licenses") == expected
    assert (
        scan_licenses(make_numbered_documents(spark, [None]), model)
        .first()
        .n_paragraphs
        == 0
    )
    assert not scan_licenses(odd_docs.limit(0), model).collect()
