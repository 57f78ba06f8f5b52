import textwrap

import numpy as np
import pytest

from tallyworks.llm import license_texts
from tallyworks.llm.corpus import read_documents
from tallyworks.llm.licenses import (
    find_notices,
    license_report,
    scan_licenses,
    train_license_model,
)
from tests.llm.made_up import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_rows,
)

# Synthetic notices with wording that the model was not trained on.
UNSEEN_LICENSE_NOTICES = {
    "Copyright 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "The parser is released under the MIT license, see the file COPYING.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0; see NOTICE.": "Apache",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
    "Our library is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Server code is licensed under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Text licensed under CC BY 4.0!": "CC-BY",
    "LICENSED UNDER CC BY-NC-SA 4.0": "CC-BY-NC",
    textwrap.fill(
        license_texts.LICENSE_PASSAGES["BSD"][0], 40, subsequent_indent=" * "
    ): "BSD",
    "She studied at MIT and has a driving license.": "unknown",
    "The Apache helicopter flew under the bridge.": "unknown",
    "All seats are reserved, and the rights were sold.": "unknown",
    "Licensed under the Example Community Terms.": "unknown",
    "The general public was released from the hall.": "unknown",
}
INJECTED_LICENSE_NOTICES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC 4.0": "CC-BY-NC",
    "the MIT License": "MIT",
    "the Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_license_model(read_documents(spark, small_data))


def test_classifies_unseen_notices(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_text(0, 50)}.\n{notice}\n\n{generate_text(1, 9)}"
            for notice in UNSEEN_LICENSE_NOTICES
        ],
    )
    results = collect_by_doc_id(scan_licenses(docs_df, model))
    assert {
        notice: results[doc_id]["license"]
        for doc_id, notice in enumerate(UNSEEN_LICENSE_NOTICES)
    } == UNSEEN_LICENSE_NOTICES


def test_lists_all_license_families_in_document(spark, model):
    text = f"All rights reserved.\n{generate_text(0, 20_000)} Released under the MIT License."
    docs_df = create_documents_df(spark, [text])
    assert (
        collect_by_doc_id(scan_licenses(docs_df, model))[0]["families"]
        == "MIT,proprietary"
    )
    assert sorted(
        row["paragraph"] for row in find_notices(docs_df, model).collect()
    ) == [0, 1]


def test_prediction_requires_template_match(spark, model):
    scrambled_text = "mozilla public words mpl 2 and the mozilla more under the mpl"
    row = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, [scrambled_text]), model)
    )[0]
    assert (row["license"], row["n_unconfirmed"], row["probability"]) == (
        "unknown",
        1,
        None,
    )


def test_classifies_unseen_prose_as_unknown_with_high_confidence(model, medium_data):
    lines = [
        line
        for row in read_rows(medium_data)[-200:]
        for line in row["text"].split("\n")
    ]
    tokenized_prose = [
        line.lower().encode().split()
        for line in lines
        if not any(p in line for p in INJECTED_LICENSE_NOTICES)
    ]
    unknown_probs = model.probabilities(tokenized_prose)[:, 0]
    assert unknown_probs.min() > 0.8 and np.mean(unknown_probs) > 0.98


def test_detects_injected_notices(spark, medium_data):
    results = collect_by_doc_id(license_report(spark, medium_data))
    for row in read_rows(medium_data):
        expected = sorted(
            family
            for phrase, family in INJECTED_LICENSE_NOTICES.items()
            if phrase in row["text"]
        )
        assert results[row["doc_id"]]["families"] == ",".join(expected)
