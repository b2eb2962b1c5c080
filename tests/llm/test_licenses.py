import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from liftledger.llm import queries
from liftledger.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text

# Phrasings that never occur in the generated training data. The copyright holders and unknown licenses are fictional.
LICENSE_CASES = [
    ("This library is provided under the MIT license.", ["mit"]),
    (
        "# Licensed under the Apache\n# License, Version 2.0 (the 'License');",
        ["apache"],
    ),
    ("Foo is free software, covered by the GNU GPL v2.", ["gpl"]),
    ("See the GNU Lesser General Public License for more details.", ["lgpl"]),
    ("LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE", ["agpl"]),
    ("Photo by Jo Doe, CC BY-SA 3.0", ["cc-by-sa"]),
    ("Content is shared under CC BY-NC-SA 4.0 unless noted.", ["cc-by-nc"]),
    ("Our data is licensed under CC BY 4.0.", ["cc-by"]),
    (
        "Copyright 2020 Acme. All rights reserved. Use is governed by a BSD-style license.",
        ["bsd", "proprietary"],
    ),
    ("SPDX-License-Identifier: MPL-2.0", ["mpl"]),
    ("Released under the Frobnitz Community License 2.", ["unknown"]),
    ("Licensed under the Acme Public License, Version 2.0.", ["unknown"]),
    ("Er kam mit dem Zug und mit viel Gepäck.", []),
    ("The general public was not told that the Apache helicopters had landed.", []),
    ("The cat sleeps under the table, and all of us reserved a seat.", []),
]


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        generate_text(seed, 30, lang) for seed in range(150) for lang in ("en", "de")
    ]
    return train_license_model(
        make_documents_df(
            spark, [*corpus, None, "", *["Released under the MIT License."] * 40]
        )
    )


def test_classifies_unseen_phrasings(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(-1)}.\n{text}\n\n{generate_text(-2, lang='de')}"
            for text, _ in LICENSE_CASES
        ],
    )
    rows = collect_by_id(scan_licenses(docs_df, model))
    assert [
        (text, rows[doc_id]["licenses"])
        for doc_id, (text, _) in enumerate(LICENSE_CASES)
    ] == LICENSE_CASES


def test_findings_with_edge_cases_and_column_name_collisions(spark, model):
    notice = "Released under the MIT License."
    long_text = f"😀 {generate_text(1, 200_000)}.\n{notice}"
    docs_df = make_documents_df(
        spark,
        [
            None,
            "",
            "\n\n",
            long_text,
            f"{notice}\n{notice}",
            f"{generate_text(3)} {notice} {generate_text(4)}",
        ],
    )
    rows = collect_by_id(
        scan_licenses(
            docs_df.withColumns({"licenses": lit(1), "result": lit(2)}), model
        )
    )
    assert [len(rows[doc_id]["license_findings"]) for doc_id in range(6)] == [
        0,
        0,
        0,
        1,
        2,
        1,
    ]
    (finding,) = rows[3]["license_findings"]
    assert long_text[finding["start"] : finding["end"]] == notice
    assert (finding["family"], finding["template_match"], rows[3]["result"]) == (
        "mit",
        1.0,
        2,
    )
    assert 0.9 < finding["probability"] <= 1


def test_model_trained_on_empty_corpus_detects_licenses(spark):
    empty_df = make_documents_df(spark, [])
    model = train_license_model(empty_df, examples=3_000)
    assert scan_licenses(empty_df, model).collect() == []
    assert scan_licenses(
        make_documents_df(spark, ["All rights reserved."]), model
    ).first().licenses == ["proprietary"]


def test_detects_corpus_licenses_without_false_positives(spark, medium_folder):
    families = {
        "Apache L": "apache",
        "BY-NC": "cc-by-nc",
        "GNU G": "gpl",
        "MIT L": "mit",
        "All rights": "proprietary",
    }
    actual = collect_by_id(queries.stated_licenses(spark, medium_folder))
    for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist():
        expected = sorted(
            {families[marker] for marker in re.findall("|".join(families), row["text"])}
        )
        assert actual[row["doc_id"]]["licenses"] == ",".join(expected)
