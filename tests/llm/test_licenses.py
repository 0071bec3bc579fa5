from __future__ import annotations

import argparse
import inspect
import re
import statistics
import tarfile
import textwrap

import pytest

from quarry.llm import licenses
from tests.llm.odd_rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def model(spark):
    return licenses.fit(spark)


def families(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_paragraphs(docs, *model).collect()
    return [sorted(r["family"] for r in found if r["doc_id"] == i) for i in range(len(texts))]


def test_families_unknown_licences_and_other_sentences(spark, model):
    texts = {
        1: "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.",
        2: "Released under the MIT License.",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: "licensed under cc by-nc 4.0",
        5: "Licensed under the Blue Heron Community License, edition 7.",
        6: "My license to drive was renewed last week in town.",
        7: "No notice here.", 8: None, 9: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["paragraph"], r["family"]) for r in licenses.license_paragraphs(docs, *model).collect()}
    assert found == {1: (1, "Apache-2.0"), 2: (0, "MIT"), 3: (0, "GPL-3.0"), 4: (0, "CC-BY-NC-4.0"), 5: (0, "unknown")}
    assert licenses.license_paragraphs(odd_documents(spark), *model).count() == 0
    assert licenses.license_paragraphs(no_documents(spark), *model).count() == 0


def test_notices_without_the_word_license(spark, model):
    texts = ["Some prose.\nAll rights reserved.", "Dedicated to the public domain", "CC BY 4.0",
             "Redistribution and use in source and binary forms, with or without modification, are permitted",
             "The seats were reserved, and all went well in the end.",
             "river " * 300 + "Released under the MIT License. " + "river " * 300 + "All rights reserved."]
    assert families(spark, model, texts) == [["proprietary"], ["unknown"], ["CC-BY-4.0"], ["BSD"], [], ["MIT", "proprietary"]]


def test_lines_of_headers_and_licence_texts(spark, model):
    texts = ["it under the terms of the GNU General Public License as published by", "SPDX-License-Identifier: Apache-2.0",
             "MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy",
             "the Free Software Foundation, either version 3 of the License, or", "SPDX-License-Identifier: GPL-2.0-only"]
    assert families(spark, model, texts) == [["GPL"], ["Apache-2.0"], ["MIT"], ["MIT"], ["GPL-3.0"], ["GPL-2.0"]]


def test_code_and_prose_hold_no_notices(spark, model):
    modules = [textwrap, tarfile, statistics, argparse]  # none that the model learns from
    # The head of a module may be a real notice.
    lines = [line for module in modules for line in inspect.getsource(module).partition("\nimport ")[2].split("\n")
             if not re.search("licen|copyright|rights|permission|software|warrant|liab", line, re.I)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert len(lines) > 7000
    assert licenses.license_paragraphs(docs, *model).count() <= 1
