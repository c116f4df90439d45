"""License detection tests. The notices and surrounding text are synthetic; none is a verbatim copy of a template."""

import re

import pytest

from meterworks.llm import queries
from meterworks.llm.licenses import (
    classify_paragraphs,
    aggregate_document_licenses,
    train_license_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    with_edge_case_rows,
)

UNSEEN_LICENSE_TEXTS = {
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use it otherwise': "Apache",
    "This gem is released under the MIT license, see the file.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    'documentation files (the "Software"), to deal in the Software without restriction, including': "MIT",
    "Our tool is licensed under the GNU General Public License, version 2.": "GPL",
    "It is licensed under the GNU Lesser General Public License version 3": "LGPL",
    "Use of this source code is governed by a BSD-style license that is in the root folder": "BSD",
    "Photo licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Text is licensed under CC BY 4.0.": "CC-BY",
    "Text is licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "(c) 2020 Somebody. ALL RIGHTS RESERVED!": "proprietary",
    "She lost her license after the general public complained.": "unknown",
    "He studied at MIT and flew an Apache.": "unknown",
    "We reserved a table for all of us.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    """Train the license model on an empty corpus, the hardest case for the `unknown` class."""
    return train_license_model(make_corpus_df(spark, []))


def test_classifies_unseen_notices_by_family_and_edge_cases_as_unknown(spark, model):
    texts = [
        f"{generate_text(i, 40)}\n\n{notice}\n\n{generate_text(i, 400 * i)}"
        for i, notice in enumerate(UNSEEN_LICENSE_TEXTS)
    ]
    licenses_df = aggregate_document_licenses(
        classify_paragraphs(make_corpus_df(spark, with_edge_case_rows(texts)), model)
    )
    assert not uses_python_udf(licenses_df)
    assert [row.license for row in sorted(licenses_df.collect())] == [
        *UNSEEN_LICENSE_TEXTS.values(),
        *["unknown"] * len(EDGE_CASE_TEXTS),
    ]


def test_prediction_requires_template_confirmation(spark, model):
    rows = [
        (1, "Apache 2.0 license; the Apache License"),
        (2, "All rights reserved\nReleased under the MIT License"),
    ]
    unconfirmed_doc, multi_license_doc = sorted(
        aggregate_document_licenses(
            classify_paragraphs(make_corpus_df(spark, rows), model)
        ).collect()
    )
    assert [
        (statement.family, statement.confirmed)
        for statement in unconfirmed_doc.statements
    ] == [("Apache", False)]
    assert unconfirmed_doc.license == "unknown"
    assert (multi_license_doc.license, multi_license_doc.families) == (
        "proprietary",
        ["MIT", "proprietary"],
    )
    assert (
        aggregate_document_licenses(
            classify_paragraphs(make_corpus_df(spark, []), model)
        ).collect()
        == []
    )


def test_license_scan_query_has_no_false_positives_or_negatives(spark, data_dirs):
    family_by_keyword = {
        "Apache": "Apache",
        "MIT L": "MIT",
        "GNU G": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    expected = {
        doc_id: ",".join(
            sorted(
                {
                    family_by_keyword[keyword]
                    for keyword in re.findall("|".join(family_by_keyword), text or "")
                }
            )
        )
        for doc_id, text in read_parquet_rows(
            data_dirs["small"], "documents", "doc_id", "text"
        )
    }
    assert (
        dict(
            queries.license_scan(spark, data_dirs["small"])
            .select("doc_id", "families")
            .collect()
        )
        == expected
    )
