"""Licence notices in documents, by a trained paragraph classifier.

A logistic regression over sparse word n-grams tells licence families and an
unknown class apart. It is trained on the notices below, on damaged copies of
them, and on sentences that use the same words for something else. The least
probability it must reach is calibrated on copies it was not trained on. A
prediction counts only if the paragraph also has most words of a notice of the
predicted family. Where a paragraph names several licences, its clauses are
classified on their own, too.

Every n-gram the model knows contains a root that all notices share, so a
paragraph without such a root is unknown and only the others are classified.
All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Usual notices by licence family, in short and long forms. Each family also has
#: its SPDX tags (below) as notices.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004", "the Apache License 2.0",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "The MIT License (MIT)", "the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "isc": ["Released under the ISC License.", "the ISC license",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "bsd": ["Licensed under the BSD 3-Clause License.", "This code is released under a BSD-style license.", "the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL v2 or later license.", "the GPL license",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL license.",
             "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "This library is released under the LGPL license."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the MPL 2.0 license."],
    "epl": ["This program is made available under the terms of the Eclipse Public License 2.0.", "Licensed under the EPL 2.0 license.", "the Eclipse Public License 2.0"],
    "cc0": ["Licensed under CC0 1.0 Universal.", "Released under the CC0 license.", "This work is licensed under a Creative Commons Zero 1.0 Universal License."],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 by the author. All rights reserved.", "© The Press. All rights reserved.", "All rights reserved worldwide.",
                            "All rights reserved. No part of this work may be reproduced without written permission of the publisher."],
}
#: What the terms of the Creative Commons licences are called.
CC_TERMS = {"by": "Attribution", "nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
for _terms in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
    NOTICES[f"cc-{_terms}"] = [f"Licensed under CC {_terms.upper()} 4.0.", f"This work is licensed under a Creative Commons "
                               f"{'-'.join(CC_TERMS[term] for term in _terms.split('-'))} 4.0 International License."]
SPDX_TAGS = {
    "apache-2.0": ["Apache-2.0"], "mit": ["MIT"], "isc": ["ISC"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "gpl": ["GPL-2.0-only", "GPL-3.0-or-later"],
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"], "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later"], "mpl-2.0": ["MPL-2.0"], "epl": ["EPL-2.0"], "cc0": ["CC0-1.0"],
    **{family: [f"{family.upper()}-4.0"] for family in NOTICES if family.startswith("cc-")},
}
for _family, _tags in SPDX_TAGS.items():
    NOTICES[_family] += [f"SPDX-License-Identifier: {tag}" for tag in _tags]
#: Sentences that use the same words for something else.
NOTICES[UNKNOWN] = [
    "He lost his driving license last year.", "The restaurant has no license to sell wine.", "You need permission to enter the building.",
    "A fishing license is sold at the harbour.", "The warranty covers two years of use.", "She was licensed as a doctor in the spring.",
    "All rights reserved by the licensed dealer.", "The king had all rights reserved for his family.",
    "Fishing rights reserved for members are listed at the harbour.", "The treaty left all rights reserved to the states untouched.",
    "They gave up all the rights reserved to the crown.", "She lists the rights reserved to tenants.", "Permission was granted by the mayor.",
    "The software license costs ten dollars a month.", "Water is free for redistribution among the fields.", "Please read the license before you install the program."]
#: More of them, by who does what: the model never sees those of the last three people, on which it is calibrated.
PEOPLE = ["The owner", "A teacher", "Our neighbour", "The city", "This company", "My sister", "The pilot", "An agency", "The museum"]
DEEDS = ["renewed the license in May", "asked for permission to build a wall", "sells a license for every boat", "is licensed to carry passengers",
         "planned the redistribution of land", "has the first rows and all rights reserved to members", "got a public license for the market", "needs general permission to film",
         "lost a license under the old law", "wrote about the version of the license that was never signed"]
ROOTS = ["licen", "permission", "redistribut", "rights reserved"]
#: Between two licences of one paragraph.
CLAUSE_END = r"(?i)\s+(?:and|or|and/or)\s+(?=(?:the|under|a|an)\b)|;\s+|(?<=\w\w[.])\s+(?=\p{Lu})"
FEATURES = 1 << 13
COPIES = 12


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def ngrams(text_words: Column) -> Column:
    """Runs of one to six words that contain a root."""
    places = F.sequence(F.lit(1), F.greatest(F.size(text_words), F.lit(1)))
    runs = F.flatten(F.transform(places, lambda i: F.transform(F.sequence(F.lit(1), F.lit(6)), lambda n: F.array_join(F.slice(text_words, i, n), " "))))
    return F.filter(F.array_distinct(runs), lambda g: g.rlike("|".join(ROOTS)))


@dataclass
class LicenseModel:
    """The regression and the least probability of a family that counts."""

    regression: LogisticRegressionModel
    least: float


def _scored(rows: DataFrame, regression: LogisticRegressionModel) -> DataFrame:
    """Add the likeliest family and its probability to rows with ngrams."""
    chances = F.transform(vector_to_array("probability"), lambda p, i: F.struct(p.alias("chance"), F.element_at(_names(), i + 1).alias("family")))
    return (regression.transform(HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features").transform(rows))
            .withColumn("best", F.array_max(F.filter(chances, lambda c: c["family"] != UNKNOWN)))
            .drop("features", "rawPrediction", "probability", "prediction"))


def _names() -> Column:
    return F.array(*map(F.lit, NOTICES))


def train_license_model(spark: SparkSession) -> LicenseModel:
    """Fit the regression on damaged copies of the notices, each without about
    an eighth of its words. Sentences with other meanings that the model has not
    seen give the least probability that counts."""
    unknown = float(list(NOTICES).index(UNKNOWN))
    rows = [(float(i), text, False) for i, texts in enumerate(NOTICES.values()) for text in texts]
    rows += [(unknown, f"{who} {deed}.", who in PEOPLE[-3:]) for who in PEOPLE for deed in DEEDS]
    notices = spark.range(0, 1, 1, 1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(held).alias("held")) for label, text, held in rows])))
    notices = notices.select("label", "held", words(F.col("text")).alias("words"))
    copies = notices.select("label", "held", "words", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    kept = F.filter("words", lambda w, i: (F.col("copy") == 0) | (F.pmod(F.xxhash64(w, i, F.col("copy")), F.lit(8)) != 0))
    copies = copies.select("label", "held", ngrams(kept).alias("ngrams")).where(F.size("ngrams") > 0)
    features = HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features")
    regression = LogisticRegression(regParam=0.002, maxIter=60).fit(features.transform(copies.where("NOT held")))
    others = _scored(copies.where("held"), regression)
    return LicenseModel(regression, max(0.5, others.agg(F.percentile("best.chance", F.lit(0.99))).first()[0]))


def license_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Paragraphs that state a licence: doc_id, paragraph (its number), family,
    score and text. A paragraph ends at a blank line and after a line that ends
    a sentence."""
    root = rf"(?i)(?:{'|'.join(ROOTS)})".replace(" ", r"[^\p{L}\p{N}]+")
    joined = F.regexp_replace("text", r"(?<![.:!?;\s])[ \t]*\r?\n(?=[^\s])", " ")
    paragraphs = (docs.where(F.col("text").rlike(root)).select("doc_id", F.posexplode(F.split(joined, r"\s*\n\s*")).alias("paragraph", "text"))
                  .where(F.col("text").rlike(root)))
    clauses = F.filter(F.split("text", CLAUSE_END), lambda c: c.rlike(root))
    parts = F.when(F.size(clauses) > 1, F.concat(F.array("text"), clauses)).otherwise(F.array("text"))
    paragraphs = (paragraphs.withColumn("part", F.explode(parts)).withColumn("words", words(F.col("part")))
                  .withColumn("ngrams", ngrams(F.col("words"))).drop("part"))
    notices = F.create_map(*(part for family, texts in NOTICES.items() for part in (
        F.lit(family), F.array(*(F.array_distinct(words(F.lit(text))) for text in texts)))))
    alike = F.exists(F.element_at(notices, F.col("best.family")), lambda n: F.size(F.array_intersect(n, "words")) >= 0.75 * F.size(n))
    return (_scored(paragraphs, model.regression).where((F.col("best.chance") >= model.least) & alike)
            .groupBy("doc_id", "paragraph", F.col("best.family").alias("family")).agg(F.max("best.chance").alias("score"), F.first("text").alias("text")))


def document_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per document: doc_id, licenses (its families in order of name) and
    n_paragraphs that state one. ``docs`` needs doc_id (unique) and text; other
    columns are ignored. NULL and empty texts have none."""
    found = (license_paragraphs(docs, model).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("family")).alias("licenses"), F.count_distinct("paragraph").alias("n_paragraphs")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"))
