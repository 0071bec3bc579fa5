"""Licence notices in documents, found by a classifier of paragraphs.

Two sparse logistic regressions over single words and word pairs tell notices from
other text and name their licence family. They read every paragraph, long ones in
overlapping passages. They learn from short notices, file headers, licence texts and
SPDX lines, whole and in pieces, with words left out. How sure the second is of
notices it hasn't seen sets the bar below which a notice is of an unknown licence, and a
comparison with the nearest standard text of the family confirms the rest.
"""

from __future__ import annotations

import inspect
import random
import re
from importlib import import_module

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import bind
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

NONE, UNKNOWN, PROPRIETARY = "none", "unknown", "proprietary"
#: What notices call a licence. A family without a version is for notices that don't tell it.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"),
    "MIT": ("MIT License",),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1", "LGPL-2.1-or-later"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0", "LGPL-3.0-or-later"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPLv3", "AGPL-3.0"),
    "BSD": ("BSD license", "BSD-style license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "MPL-2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 license waiver"),
    PROPRIETARY: ("proprietary license",),
    UNKNOWN: ("Example Community License, edition 4", "Northern Software License", "terms in the LICENSE file", "license below"),
}
#: How short notices put a licence's name.
PHRASES = ("{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
           "This library is distributed under the terms of the {}", "This source code is subject to the terms of the {}",
           "Use of this source code is governed by a {}", "SPDX-License-Identifier: {}")
#: Headers, licence texts and notices that name no licence.
TEXTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an '
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MIT": (
        "License: MIT", "Licensed under MIT", "SPDX-License-Identifier: MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "https://www.gnu.org/licenses/",
    ),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    "LGPL": ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation",
             "See the GNU Lesser General Public License for more details."),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",),
    "AGPL-3.0": ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    "BSD-2-Clause": ("SPDX-License-Identifier: BSD-2-Clause",),
    "BSD-3-Clause": (
        "SPDX-License-Identifier: BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    "CC-BY-4.0": ("https://creativecommons.org/licenses/by/4.0/", "Licensed under CC BY 4.0, Creative Commons Attribution"),
    "CC-BY-SA-4.0": ("https://creativecommons.org/licenses/by-sa/4.0/",),
    "CC-BY-ND-4.0": ("https://creativecommons.org/licenses/by-nd/4.0/",),
    "CC-BY-NC-4.0": ("https://creativecommons.org/licenses/by-nc/4.0/",),
    "CC-BY-NC-SA-4.0": ("https://creativecommons.org/licenses/by-nc-sa/4.0/",),
    "CC-BY-NC-ND-4.0": ("https://creativecommons.org/licenses/by-nc-nd/4.0/",),
    "CC0-1.0": ("Dedicated to the public domain under the CC0 1.0 license waiver",
                "https://creativecommons.org/publicdomain/zero/1.0/"),
    PROPRIETARY: (
        "All rights reserved.", "Copyright (c) 2020 Example Company. All rights reserved.", "Alle Rechte vorbehalten.",
        "Tous droits réservés.", "Todos los derechos reservados.", "Confidential and proprietary",
        "No part of this publication may be reproduced, distributed or transmitted in any form without the prior written "
        "permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    UNKNOWN: (
        "Dedicated to the public domain", "This work is in the public domain", "Released into the public domain by its author",
        "This is free and unencumbered software released into the public domain.",
        "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted",
        "Free for personal and non-commercial use", "You may copy and share this text freely if you name its author",
        "See the LICENSE file for license terms", "SPDX-License-Identifier: LicenseRef-Example",
    ),
}
#: Sentences that grant nothing, many with words that notices use too; the empty one stands for text without any known word.
OTHER = (
    "",
    "She renewed her driving license at the office in town last week",
    "The bar lost its liquor license after the inspection",
    "Poetic license lets the author bend the facts of the story",
    "A license is needed for fishing in this river from spring to autumn",
    "The ministry may license new operators next year",
    "He holds a pilot licence and flies every weekend",
    "The committee discussed the license fees for television and radio",
    "All the seats in the front rows were reserved for guests",
    "They fought for equal rights and for the right to vote in all states",
    "The table by the window is reserved for the family at eight",
    "The library is open to the public from Monday to Friday",
    "The general spoke in public about the terms of the peace",
    "This program was shown on television and is free to watch",
    "The new version of the software is faster and uses less memory than the one before",
    "You can find a copy of the report in the files of the office",
    "Please see the next page for more details about the trip",
    "The work is done and the tools are back in the shed",
    "Under the bridge the water was dark and it moved without a sound",
    "He asked for permission to leave the room and was told to wait",
    "The contract was signed by both parties and the damages were paid",
    "The source of the river lies in the mountains to the north",
    "A person of any age may use the pool in the summer",
    "The distribution of income has changed in the last twenty years",
    "It was the best of times and it was the worst of times",
    "They were in the house when the rain began and had no other place to go",
    "We have to be there by noon, or the others will go without us",
    "If you want to get a good price, do not sell at the end of the year",
    "His brother is an engineer and her sister works as a doctor in the city",
    "There are 3 apples and 2 pears in the basket, and 4 more on the table",
    "In 2020 the company had 40 people and sales of 2.0 million",
    "Version 3 of the plan was better than version 2, but no one read it",
    "The conditions on the road were bad, and the following day was no better",
    "The names of the authors are on the first page of the book",
    "For this purpose, the form must be sent to the office by post",
    "It is not known who wrote the text or when it was published",
    "This is one of those things that you may never have to do again",
    "The foundation gave money to the school and to the hospital",
    "A notice on the door said that the shop was closed for the holidays",
    "The creative director made common cause with the staff",
    "The domain of the function is the set of all real numbers",
    "Import the module, then call the function with the path of the file as its argument",
)
#: Everyday words of several languages, the most frequent first, some of which notices use too. In any order they grant nothing.
EVERYDAY = """the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one
you were all her she there would their we him been has when who will no more if out so any may must shall other above below under
can see get use used using name names file files copy list source code form text data line version section following above each
such than then these those into only also its do does did what where how new first last made make program function class return
import value string object error type default set end none true false http https www org com html 0 1 2 3 4 5 6 7 8 9 10 19 20 100
der die das und mit von zu den ist nicht ein eine im auf für es le la les des et en un une du que est pour dans por el los las con
una se del al para no""".split()
SCRAMBLED = 3000
#: Modules of Python's standard library whose documentation and source are text without notices.
WRITTEN_MODULES = ("pydoc_data.topics", "email.message", "http.cookiejar", "json.decoder", "unittest.case", "logging.config",
                   "xml.dom.minidom", "urllib.request", "asyncio.streams", "importlib.metadata", "concurrent.futures.thread")
WRITTEN = 8000
VARIANTS = 8
MISSED_SHARE = 0.02
MIN_LIKENESS = 0.7
#: Text that is less like any standard text than this is no notice, whatever its words.
LEAST_LIKENESS = 0.3
#: How sure it must be that a text is a notice if no standard text confirms it.
SURE_NOTICE = 0.95
#: Words of a piece of a licence text, as a broken line has them.
PIECE = 12
#: Words of half a passage. A passage shares each half with a neighbour, so no notice of this length is cut in two.
HALF_PASSAGE = 20


def standard_texts() -> dict[str, list[str]]:
    """All standard texts of each family: its names in the phrases of short notices, headers and licence texts."""
    return {family: [*(phrase.format(name) for name in names for phrase in PHRASES), *TEXTS.get(family, ())]
            for family, names in NAMES.items()}


def notice_words(text: Column) -> Column:
    """Lower-cased words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def written_lines(n: int = WRITTEN) -> list[str]:
    """Up to ``n`` lines of prose, tables and code, drawn evenly; lines that speak of rights are left out."""
    texts = []
    for name in WRITTEN_MODULES:
        module = import_module(name)
        texts += module.topics.values() if hasattr(module, "topics") else [inspect.getsource(module)]
    lines = sorted({line.strip() for text in texts for line in text.split("\n") if not re.search("licen[cs]|copyright|rights", line, re.I)})
    return random.Random(0).sample(lines, min(n, len(lines)))


def training_notices(spark: SparkSession, variants: int = VARIANTS) -> DataFrame:
    """Standard texts, their pieces, and other sentences, each in ``variants`` versions; everyday words in random order; and lines of documentation and code.

    All versions but the first lack about an eighth of their words. Words with
    digits stay, because only they tell the versions of a licence apart.
    """
    families = [*NAMES, NONE]
    rows = []
    for family, texts in [*standard_texts().items(), (NONE, OTHER)]:
        for text in texts:
            parts = text.split()
            pieces = [" ".join(parts[at:at + PIECE]) for at in range(0, len(parts) - PIECE // 2, PIECE // 2)]
            rows += [(families.index(family), part) for part in dict.fromkeys([text, *(pieces if len(parts) > PIECE else ())])]
    sentences = spark.createDataFrame(rows, "label int, text string")
    version = sentences.select("label", "text", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))).alias("version"))
    draw, weights = random.Random(0), [1 / (10 + rank) for rank in range(len(EVERYDAY))]
    scrambled = [(len(NAMES), " ".join(draw.choices(EVERYDAY, weights, k=draw.randint(1, 2 * HALF_PASSAGE))), at % variants)
                 for at in range(SCRAMBLED)]
    written = [(len(NAMES), line, at % variants) for at, line in enumerate(written_lines())]
    version = version.union(spark.createDataFrame(scrambled + written, "label int, text string, version int"))
    kept = F.filter(notice_words(F.col("text")), lambda word: (F.col("version") == 0) | word.rlike(r"\d") | (
        F.pmod(F.xxhash64(word, "version"), F.lit(8)) != 0))
    return version.select("label", "version", kept.alias("words")).coalesce(1)


def fit(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The model (vocabulary, notice or not, family) and the least probability at which a family is taken for known.

    A quarter of the versions is kept out of the fit. The bar is set so that
    only :data:`MISSED_SHARE` of those notices falls below it.
    """
    checkpoint_root(spark)
    examples = with_pairs(training_notices(spark)).withColumn("notice", (F.col("label") < len(NAMES)).cast("int")).checkpoint()
    vocabulary = CountVectorizer(binary=True, inputCol="grams", outputCol="features").fit(examples.where("notice = 1 AND version = 0"))
    counted = vocabulary.transform(examples).cache()
    learned = counted.where("version % 4 != 3")
    notice = LogisticRegression(elasticNetParam=1.0, regParam=0.0002, maxIter=60, labelCol="notice", probabilityCol="notice_chances",
                                rawPredictionCol="notice_raw", predictionCol="is_notice").fit(learned)
    family = LogisticRegression(elasticNetParam=1.0, regParam=0.0002, maxIter=60, family="multinomial").fit(learned.where("notice = 1"))
    sure = F.element_at(vector_to_array("probability"), F.col("label") + 1)
    bar = family.transform(counted.where("version % 4 = 3 AND notice = 1")).agg(F.percentile(sure, F.lit(MISSED_SHARE))).first()[0]
    counted.unpersist()
    return PipelineModel([vocabulary, notice, family]), min(bar, 0.9)


def with_pairs(paragraphs: DataFrame) -> DataFrame:
    """Add ``grams``: the single words of ``words`` and all pairs of neighbours."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs)
    return pairs.withColumn("grams", F.concat("words", "pairs")).drop("pairs")


def passages(text: Column) -> Column:
    """A paragraph as passages of at most twice :data:`HALF_PASSAGE` words that overlap by half; none for a blank one."""
    halves = F.regexp_extract_all(text, F.lit(rf"(?:\S++\s*+){{1,{HALF_PASSAGE}}}"), F.lit(0))
    return bind(halves, lambda h: F.when(F.size(h) < 2, h).otherwise(
        F.zip_with(F.slice(h, 1, F.size(h) - 1), F.slice(h, 2, F.size(h) - 1), lambda half, other: F.concat(half, other))))


def likeness(grams: Column, family: Column) -> Column:
    """How much of the nearest standard text of ``family`` (its position) a passage contains, or the other way round.

    Both are compared by their words and pairs of neighbours; numbers and single
    letters alone, of which code is full, don't count. A passage of fewer
    than five words must contain the standard text, since it is part of too many.
    """
    def parts(text: str) -> str:
        words = re.findall(r"[^\W_]+", text.lower())
        grams = {*words, *(" ".join(pair) for pair in zip(words, words[1:], strict=False))}
        return "|".join(sorted(gram for gram in grams if re.search(r"[^\W\d_]{2}", gram)))

    standard = F.array(*[F.lit("\n".join(map(parts, texts))) for texts in standard_texts().values()])

    def nearest(own: Column) -> Column:
        def share(line: Column) -> Column:
            text = F.split(line, r"\|")
            return F.size(F.array_intersect(text, own)) / F.when(F.size(own) < 9, F.size(text)).otherwise(
                F.least(F.size(text), F.size(own)))
        return F.array_max(F.transform(F.split(F.get(standard, family), "\n"), share))

    return bind(F.filter(F.array_distinct(grams), lambda gram: gram.rlike(r"\p{L}{2}")), nearest)


def license_paragraphs(docs: DataFrame, model: PipelineModel, bar: float) -> DataFrame:
    """Every paragraph (line) that grants or reserves rights, with its licence family.

    Columns: ``doc_id``, ``paragraph`` (its line number from 0), ``text`` (in a
    long paragraph, the passage with the notice), ``family``, ``probability``,
    ``likeness`` (to the family's nearest standard text) and ``confirmed``. A
    notice that is too uncertain or too unlike its family's texts has family
    ``unknown``. A paragraph with notices of several families has a row for each.
    Null and empty texts have no paragraphs; repeated rows are reported each.
    """
    checkpoint_root(docs.sparkSession)
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    read = lines.select("doc_id", "row", "paragraph", F.explode(passages(F.col("line"))).alias("text"))
    vocabulary, notice, family_model = model.stages
    counted = vocabulary.transform(with_pairs(read.withColumn("words", notice_words(F.col("text")))))
    # Saved, so that Spark doesn't compare every paragraph with the standard texts before it is known to be a notice.
    found = notice.transform(counted).where("is_notice = 1").select(
        "doc_id", "row", "paragraph", "text", "grams", F.get(vector_to_array("notice_chances"), F.lit(1)).alias("notice_chance")).checkpoint()
    named = family_model.transform(vocabulary.transform(found)).select(
        "doc_id", "row", "paragraph", "text", "grams", "notice_chance", F.array_max(vector_to_array("probability")).alias("probability"),
        F.col("prediction").cast("int").alias("best"))
    compared = named.withColumn("likeness", likeness(F.col("grams"), F.col("best"))).where(
        F.col("likeness") >= LEAST_LIKENESS)
    family = F.get(F.array(*map(F.lit, NAMES)), F.col("best"))
    sure = (F.col("probability") >= bar) & (F.col("likeness") >= MIN_LIKENESS) & (family != UNKNOWN)
    judged = compared.withColumn("confirmed", sure).where(F.col("confirmed") | (F.col("notice_chance") >= SURE_NOTICE)).withColumn("family", F.when(sure, family).otherwise(UNKNOWN))
    paragraph = Window.partitionBy("row", "paragraph")
    surest = F.row_number().over(Window.partitionBy("row", "paragraph", "family").orderBy(F.desc("probability"), "text"))
    return judged.select("*", surest.alias("place"), F.max("confirmed").over(paragraph).alias("any_confirmed")).where(
        "place = 1 AND (confirmed OR NOT any_confirmed)").select(
        "doc_id", "paragraph", "text", "family", "probability", "likeness", "confirmed")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_paragraphs(read_table(spark, data_dir, "documents"), *fit(spark))
