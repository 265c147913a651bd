import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from intentloop.llm.licences import notices
from intentloop.llm.licences.scan import fit_licence_scanner, scan_licences
from intentloop.llm.queries import document_licences
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import collect_rows, run_sql

# Synthetic notices whose wording differs from every template.
UNSEEN_NOTICES = {
    "Our toolkit is released under the MIT license (see COPYING).": "MIT",
    "# Copyright 2031 Nobody. All rights reserved. Licensed under Apache-2.0": "Apache",
    "Photos: licensed under CC BY-NC-SA 4.0, unless noted.": "CC-BY-NC-SA",
    "Photos: licensed under CC BY-NC 4.0, unless noted.": "CC-BY-NC",
    "Photos: licensed under CC BY 4.0, unless noted.": "CC-BY",
    "THE GAME IS DISTRIBUTED UNDER THE TERMS OF THE GNU GENERAL PUBLIC LICENSE": "GPL",
    "The codec is licensed under the GNU Lesser General Public License.": "LGPL",
    "/* SPDX-License-Identifier: BSD-2-Clause */": "BSD",
    "© Some Press, all rights reserved": "proprietary",
}
TEXTS_WITHOUT_NOTICES = [
    "She studied at MIT and lost her driving license.",
    "The Apache helicopter was released from service.",
    "Licensed under the Frobnicate Community Terms.",
    "All tables are reserved tonight.",
]


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(1)
    return fit_licence_scanner(
        documents(spark, [generate_text(rng, 60) for _ in range(200)])
    )


def run_licence_scan(spark, scanner, texts, ids=None):
    return collect_rows(
        scan_licences(documents(spark, texts, ids), scanner).sort("doc_id")
    )


def test_classifies_unseen_notices_without_false_positives(spark, scanner):
    licences = [
        row["licence"]
        for row in run_licence_scan(
            spark, scanner, [*UNSEEN_NOTICES, *TEXTS_WITHOUT_NOTICES]
        )
    ]
    assert licences == [
        *UNSEEN_NOTICES.values(),
        *["unknown"] * len(TEXTS_WITHOUT_NOTICES),
    ]


def test_reports_spans_of_multiple_and_line_wrapped_notices(spark, scanner):
    header = textwrap.indent(textwrap.fill(notices.templates()["AGPL"][0], 67), " * ")
    text = f"Ünïcode 😀.\n{header}\n\n{generate_text(random.Random(2), 250_000)}.\nReleased under MIT."
    [row] = run_licence_scan(spark, scanner, [text])
    assert (row["licence"], row["families"]) == ("AGPL AND MIT", ["AGPL", "MIT"])
    spans = [text[finding["start"] : finding["end"]] for finding in row["findings"]]
    assert spans == [header + "\n", "Released under MIT."]


def test_prediction_requires_template_confirmation(spark, scanner):
    [row] = run_licence_scan(
        spark, scanner, ["spdx license, licensed; identifier apache 2 under apache"]
    )
    assert [(f["family"], f["confirmed"]) for f in row["findings"]] == [
        ("Apache", False)
    ]
    assert row["licence"] == "unknown"


def test_probabilities_are_calibrated_on_unseen_paragraphs(scanner):
    rng = random.Random(3)
    classifier = scanner.classifier
    examples = [
        (f, rng.choice(t)) for f, t in notices.templates().items() for _ in range(20)
    ]
    examples += [(notices.UNKNOWN, "")] * 300
    paragraphs = [
        f"{text} {generate_text(rng, rng.randrange(80))}" for _, text in examples
    ]
    probabilities = classifier.probabilities(pa.array(paragraphs))
    is_correct = probabilities.argmax(axis=1) == [
        classifier.families.index(f) for f, _ in examples
    ]
    assert is_correct.mean() >= 0.98
    assert np.mean(probabilities.max(axis=1)) == pytest.approx(
        is_correct.mean(), abs=0.02
    )


def test_handles_edge_cases_and_empty_corpus(spark):
    empty_corpus_scanner = fit_licence_scanner(documents(spark, []))
    rows = run_licence_scan(
        spark, empty_corpus_scanner, [*EDGE_CASE_TEXTS, "\n", "\n\n"], [None, 1, 1] * 3
    )
    assert [(row["licence"], row["findings"]) for row in rows] == [("unknown", [])] * 9
    assert (
        run_licence_scan(spark, empty_corpus_scanner, [None])[0]["licence"] == "unknown"
    )
    assert (
        run_licence_scan(spark, empty_corpus_scanner, ["All rights reserved."])[0][
            "licence"
        ]
        == "proprietary"
    )
    assert run_licence_scan(spark, empty_corpus_scanner, []) == []


def test_detects_licence_families_in_sample_documents(spark, sample):
    phrases = {
        "Apache": "Apache License, Version 2.0",
        "CC-BY-NC": "CC BY-NC 4.0",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows_by_id = collect_by_id(document_licences(spark, sample))
    for doc in run_sql(sample, "FROM documents"):
        expected = [
            family for family, phrase in phrases.items() if phrase in doc["text"]
        ]
        assert rows_by_id[doc["doc_id"]]["families"] == expected
