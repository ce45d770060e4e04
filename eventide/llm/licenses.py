"""Find licence statements in paragraphs with a trained classifier.

A sparse multinomial logistic regression over words and word pairs tells licence families
from ordinary paragraphs. A paragraph gets a family only if its probability reaches a
threshold calibrated on held-out paragraphs and a template of that family confirms it;
otherwise it is ``unknown``. Scoring is one expression over built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import beside, drawn, let, packed, stored, thinned
from eventide.session import read_table

# Statements by which texts name their licence, by family.
TEMPLATES = [
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "You may not use this file except in compliance with the Apache License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "You can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "Creative Commons Attribution NonCommercial, for non commercial use only."),
    ("CC0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright by the author. All rights reserved. No part may be reproduced without permission."),
]
NONE = "none"
# Ordinary documents whose paragraphs are examples without a licence, at most.
SAMPLE = 500
# Altered copies of each template to train on, and words and word pairs in the vocabulary, at most.
COPIES = 60
VOCABULARY = 4_000
# Share of a paragraph's or a template's words and pairs that the other must have.
CONFIRMED = 0.5


def grams(text: Column) -> Column:
    """The distinct words and word pairs of a text, in lower case, without punctuation."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.array_distinct(F.concat(w, F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))))


def likeness(found: Column, template: Sequence[str]) -> Column:
    """Larger of the shares that a paragraph's and a template's grams have in common."""
    known = F.array(*map(F.lit, template))
    return F.size(F.array_intersect(found, known)) / F.least(F.size(found), F.lit(len(template)))


def examples(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """Paragraphs with their family: altered templates, and paragraphs of at most ``sample`` documents."""
    spark = docs.sparkSession
    near = spark.createDataFrame(TEMPLATES, "family string, paragraph string")
    copies = near.join(F.broadcast(spark.range(COPIES).withColumnRenamed("id", "copy"))).select("family", F.array_join(F.filter(
        F.split("paragraph", " "), lambda w, i: F.pmod(F.xxhash64(w, i, "copy"), F.lit(12)) > 0), " ").alias("paragraph"))
    plain = drawn(thinned(docs.select(key, text), key, sample), key, sample).select(F.explode(F.split(text, "\n")).alias("paragraph"))
    ours = spark.createDataFrame(TEMPLATES, "family string, paragraph string").select(F.explode(grams(F.col("paragraph"))).alias("g"))
    known = [r["g"] for r in ours.where("g like '% %'").distinct().collect()]
    plain = plain.where(F.size(F.array_intersect(grams(F.col("paragraph")), F.array(*map(F.lit, known)))) < 2)
    return copies.union(plain.select(F.lit(NONE), "paragraph"))


def train(paragraphs: DataFrame) -> dict:
    """Fit the classifier on rows of ``family`` and ``paragraph``.

    Four fifths fit the weights. On the rest the least probability is set: above that of
    every ordinary paragraph that looks like a licence, and never below one half. Where there
    is no ordinary paragraph, as in an empty table, made-up lines stand in for them.
    """
    rows = stored(paragraphs.select("family", "paragraph", grams(F.col("paragraph")).alias("grams")).where("size(grams) > 0")
                  .withColumn("held", F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0), "paragraphs")
    names = sorted(r["family"] for r in rows.select("family").distinct().collect())
    if NONE not in names:
        lines = [(NONE, f"line {i} of an ordinary text") for i in range(50)]
        return train(paragraphs.union(paragraphs.sparkSession.createDataFrame(lines, "family string, paragraph string")))
    rows = rows.withColumn("label", F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1.0)
    words = CountVectorizer(inputCol="grams", outputCol="features", binary=True, vocabSize=VOCABULARY, minDF=5.0).fit(rows.where("not held"))
    fit = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.9, maxIter=60, standardization=False).fit(
        words.transform(rows.where("not held")))
    weights = fit.coefficientMatrix.toArray()
    base = names.index(NONE)
    model = {"families": [n for n in names if n != NONE], "least": 0.5,
             "start": [float(fit.interceptVector[i] - fit.interceptVector[base]) for i in range(len(names)) if i != base],
             "weights": {g: [round(float(weights[i, k] - weights[base, k]), 5) for i in range(len(names)) if i != base]
                         for k, g in enumerate(words.vocabulary) if abs(weights[:, k]).max() > 1e-4}}
    wrong = rows.where("held").select("family", best(F.col("grams"), model).alias("best")).where(
        (F.col("family") == NONE) & (F.col("best.family") != NONE)).agg(F.max("best.probability")).first()[0]
    return model | {"least": max(0.5, (wrong or 0.0) + 1e-6)}


def best(found: Column, model: dict) -> Column:
    """The likeliest family of a paragraph's grams and its probability; ordinary text counts as one."""
    known = F.create_map(*(x for g, w in model["weights"].items() for x in (F.lit(g), F.array(*map(F.lit, w)))))
    start = F.array(*map(F.lit, model["start"]))
    sums = F.aggregate(F.filter(found, lambda g: F.map_contains_key(known, g)), start, lambda acc, g: F.zip_with(
        acc, F.try_element_at(known, g), lambda a, b: a + b))
    names = F.array(*map(F.lit, [NONE, *model["families"]]))
    odds = let(sums, lambda s: F.transform(F.concat(F.array(F.lit(0.0)), s), lambda x: F.exp(F.least(x, F.lit(500.0)))))
    return let(odds, lambda o: F.struct(
        F.get(names, F.array_position(o, F.array_max(o)).cast("int") - 1).alias("family"),
        (F.array_max(o) / F.aggregate(o, F.lit(0.0), lambda a, b: a + b)).alias("probability")))


def find_licenses(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with ``licenses``: its licence paragraphs in order.

    Each has ``paragraph`` (its number, from 0), ``family``, ``probability`` and ``likeness``
    to the family's templates. Ordinary paragraphs are left out; so are texts that are null
    or empty. Only paragraphs with a word or pair that speaks for a licence are scored: no
    other can be likelier a licence than ordinary text.
    """
    signs = F.array(*(F.lit(g) for g, w in model["weights"].items() if max(w) > 0))
    paragraphs = F.transform(F.split(F.coalesce(docs[text], F.lit("")), "\n"), lambda p, i: F.struct(
        i.alias("paragraph"), grams(p).alias("grams")))
    scored = F.transform(F.filter(paragraphs, lambda p: F.arrays_overlap(p["grams"], signs)), lambda p: F.struct(
        p["paragraph"].alias("paragraph"), p["grams"].alias("grams"), best(p["grams"], model).alias("best")))
    shapes: dict[str, list] = {}
    spark = docs.sparkSession
    for r in spark.createDataFrame(TEMPLATES, "family string, paragraph string").select("family", grams(F.col("paragraph")).alias("g")).collect():
        shapes.setdefault(r["family"], []).append(r["g"])

    def confirmed(p: Column) -> Column:
        like = F.coalesce(*(F.when(p["best"]["family"] == f, F.greatest(*(likeness(p["grams"], g) for g in [*gs, gs[0]])))
                            for f, gs in shapes.items()), F.lit(0.0))
        return let(like, lambda x: F.struct(
            p["paragraph"].alias("paragraph"),
            F.when((x >= CONFIRMED) & (p["best"]["probability"] >= model["least"]), p["best"]["family"]).otherwise("unknown").alias("family"),
            F.round(p["best"]["probability"], 4).alias("probability"), F.round(x, 4).alias("likeness")))

    return packed(docs, scored.alias("scored")).select("row", F.transform(
        F.filter("scored", lambda p: p["best"]["family"] != NONE), confirmed).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licence paragraphs and the families they name."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_licenses(docs, train(examples(docs)))
    return found.select(*beside(["doc_id"], families=F.array_sort(F.array_distinct("licenses.family")), licenses=F.col("licenses")))
