"""Texts that once broke an operator, and related licences."""

from __future__ import annotations

import numpy as np
import pytest

from paywatch.llm import licenses, packing


@pytest.mark.parametrize("run", [" ", "\n", " \n", "a", "7"])
def test_very_long_runs_are_tokenised_losslessly(run):
    encoding = packing.load_tokenizer(packing.default_tokenizer())
    text = "to be" + run * (2_000_000 // len(run)) + "or not"
    assert encoding.decode(packing.token_ids(encoding, text).tolist()) == text


def test_usual_texts_keep_their_ids():
    encoding = packing.load_tokenizer(packing.default_tokenizer())
    text = "A few  words,\n\n and" + " " * 1000 + "more."
    assert np.array_equal(packing.token_ids(encoding, text), encoding.encode_to_numpy(text))


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 1.", None),
    (licenses.LICENSES["GPL-2.0 notice"], "GPL-2.0 notice"),
    (licenses.LICENSES["LGPL-3.0 notice"], "LGPL-3.0 notice"),
    (licenses.LICENSES["LGPL-2.1 notice"], "LGPL-2.1 notice"),
    (licenses.LICENSES["AGPL-3.0 notice"], "AGPL-3.0 notice"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("Licensed under the Apache License, Version 1.1.", None),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0 notice"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", None),
    ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
])
def test_related_licences_are_told_apart(spark, text, name):
    rows = spark.createDataFrame([(1, text), (2, f"Some words before it. {text} And after it.")], "doc_id int, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark, rows).collect()}
    assert found == ({(1, name), (2, name)} if name else set())
