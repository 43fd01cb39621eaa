"""Licence notices found by a trained paragraph classifier, with DataFrame functions only.

A paragraph is a line of a text, or a few neighbouring lines if a notice is wrapped over
them. Its words and word pairs feed a sparse logistic
regression over licence families and the class ``unknown``. A family that wins with
enough probability is confirmed by comparing the paragraph with that family's notices.
The model is small and its size is fixed by the notices below, not by the data.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.columns import let
from stockpulse.sources.tables import table_path

UNKNOWN = "unknown"
#: Notices as they stand in source files, documents and web pages, by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License, Version 2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "MIT License",
        "The MIT License (MIT)",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License Version 3, June 2007",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "GNU Lesser General Public License Version 2.1, 1999",
        "GNU Lesser General Public License Version 3.0, 2007",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
    ],
    UNKNOWN: [
        "All rights reserved.",
        "The driver must carry a valid license and proof of insurance.",
        "The general public was free to use the library under the new terms.",
        "Permission to enter is granted to any person with a ticket.",
        "Version 2.0 of this document was released in March.",
        "The work of the commons committee is open to the public.",
        "See the terms and conditions for details.",
        "He studied at MIT and works on free software.",
        "She got her driving license while at MIT.",
    ],
}
LEAST_PROBABILITY, LEAST_LIKENESS = 0.5, 0.6
#: Lines that a wrapped notice may take until it is recognised.
WRAPPED = 4
#: The first two words of each notice that can be wrapped, which titles and tags are not.
OPENINGS = sorted({
    " ".join(re.findall("[a-z0-9]+", notice.lower())[:2])
    for family, notices in NOTICES.items() if family != UNKNOWN
    for notice in notices if notice.endswith(".") or len(notice.split()) > 8
})


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def features(paragraph: Column) -> Column:
    """Different words and word pairs of a paragraph, in lower case. Words are runs of a to z
    and digits, of which the notices consist."""
    ws = _words(paragraph)
    pairs = lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
    return let(ws, lambda w: F.array_distinct(F.concat(w, F.when(F.size(w) > 1, pairs(w)).otherwise(w))))


def train(spark: SparkSession, background: list[str], steps: int = 400, rate: float = 0.5, keep: float = 0.05, seed: int = 3) -> dict:
    """Softmax regression on the notices, shortened and framed at random, against
    ``background`` paragraphs and look-alikes as ``unknown``.

    A fifth of the examples is kept out to calibrate the probabilities with a
    temperature. Words of the background are no features, nor are pairs of them, and
    weights that stay under ``keep`` are dropped: what is left are cue words and pairs
    with one. A text without any cue word is thus ``unknown`` whatever else it says.
    """
    rng = np.random.default_rng(seed)
    filler = " ".join(background).split() or ["text"]
    rows = [(p, UNKNOWN) for p in background]
    for family, notices in NOTICES.items():
        for notice in notices:
            ws = notice.split()
            for k in range(12):
                cut = ws[: max(4, len(ws) - int(rng.integers(0, 1 + len(ws) // 4)))] if k else ws
                frame = [str(rng.choice(filler)) for _ in range(int(rng.integers(0, 12)))] if k else []
                at = int(rng.integers(0, len(frame) + 1))
                rows.append((" ".join(frame[:at] + cut + frame[at:]), family))
    got = spark.createDataFrame(rows, "paragraph string, family string").select("family", features(F.col("paragraph")).alias("f")).collect()
    classes = sorted(NOTICES)
    common = set(re.findall("[a-z0-9]+", " ".join(background).lower()))
    vocabulary = sorted({f for r in got if r.family != UNKNOWN for f in r.f if not common.issuperset(f.split())})
    index = {f: i for i, f in enumerate(vocabulary)}
    x = np.zeros((len(got), len(vocabulary) + 1))
    x[:, -1] = 1
    for i, r in enumerate(got):
        x[i, [index[f] for f in r.f if f in index]] = 1
    y = np.eye(len(classes))[[classes.index(r.family) for r in got]]
    apart = rng.random(len(got)) < 0.2
    fit, w = ~apart, np.zeros((x.shape[1], len(classes)))
    weight = 1 / y[fit].sum(0)[y[fit].argmax(1)]
    weight /= weight.sum()
    for _ in range(steps):
        slope = x[fit].T @ ((_softmax(x[fit] @ w) - y[fit]) * weight[:, None])
        w -= rate * len(classes) * slope
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - rate * 1e-4, 0)
    w[np.abs(w) < keep] = 0
    loss = [-np.log(_softmax(x[apart] @ w / t)[y[apart] == 1] + 1e-12).mean() for t in np.linspace(0.5, 3, 26)]
    w /= np.linspace(0.5, 3, 26)[int(np.argmin(loss))]
    used = np.flatnonzero(np.abs(w[:-1]).max(1) > 0)
    return {"classes": classes, "bias": w[-1].tolist(), "weights": {vocabulary[i]: w[i].tolist() for i in used},
            "cues": sorted({c for i in used for c in vocabulary[i].split()} - common)}


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def find_licences(docs: DataFrame, key: str, model: dict, text: str = "text") -> DataFrame:
    """Licence notices in whole texts: ``key``, ``paragraph`` (its place in the text, from
    0), ``family``, ``probability``, ``likeness`` (share of the nearest notice's features
    that the paragraph has) and ``notice`` (the paragraph itself).

    Paragraphs of the class ``unknown``, or like none of their family's notices, give no
    row; neither do null and empty texts. Repeated rows give repeated results.
    """
    classes, weights = model["classes"], model["weights"]
    numbers = lambda rows: F.split(F.lit(",".join(f"{v:.5g}" for r in rows for v in r)), ",").cast("array<double>")
    k = len(classes)
    flat = numbers(weights.values())
    place = F.map_from_arrays(F.split(F.lit("\n".join(weights)), "\n"), F.sequence(F.lit(0), F.lit(len(weights) - 1)))
    cued = docs.where(F.exists(_words(F.col(text)), lambda w: w.isin(*model["cues"])))
    split = cued.select(F.col(key), F.split(F.col(text), "\n").alias("lines"))
    joined = lambda i, n: F.array_join(F.slice("lines", i + 1, n), "\n")
    none = F.lit(None).cast("string")
    alone = split.select(key, F.posexplode("lines").alias("paragraph", "notice"), none.alias("line"), none.alias("rest"))
    starts = split.where(F.size("lines") > 1).select(key, "lines", F.posexplode("lines").alias("paragraph", "line"))
    wrapped = starts.where(F.exists(features(F.col("line")), lambda f: f.isin(*OPENINGS))).select(
        key, "paragraph", joined(F.col("paragraph"), WRAPPED).alias("notice"), "line",
        joined(F.col("paragraph") + 1, WRAPPED - 1).alias("rest"))
    lines = alone.unionByName(wrapped)
    seen = lines.withColumn("f", F.filter(features(F.col("notice")), lambda f: f.isin(*weights))).where(F.size("f") >= 2)
    logits = F.aggregate(
        F.transform("f", lambda f: F.element_at(place, f)), numbers([model["bias"]]),
        lambda total, at: F.zip_with(total, F.slice(flat, at * k + 1, k), lambda a, b: a + b),
    )
    chances = let(logits, lambda z: let(F.transform(z, lambda v: F.exp(v - F.array_max(z))), lambda e: F.transform(
        e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, b: a + b))))
    best = let(chances, lambda p: F.struct(F.array_max(p).alias("probability"), F.array_position(p, F.array_max(p)).alias("at")))
    named = seen.withColumn("best", best).select(
        key, "paragraph", "notice", "line", "rest", F.element_at(F.array(*map(F.lit, classes)), F.col("best.at").cast("int")).alias("family"), "best.probability"
    ).where((F.col("family") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY))
    known = docs.sparkSession.createDataFrame(
        [(family, notice) for family, notices in NOTICES.items() if family != UNKNOWN for notice in notices], "family string, known string"
    ).groupBy("family").agg(F.collect_list(features(F.col("known"))).alias("known"))
    share = lambda t, f: F.size(F.array_intersect(t, f)) / F.size(t)
    alike = lambda c: let(features(F.col(c)), lambda f: F.array_max(F.transform("known", lambda t: share(t, f))))
    # a wrapped notice needs its first line, which isn't one by itself
    begins = F.col("line").isNull() | ((alike("line") < LEAST_LIKENESS) & (alike("rest") < F.col("likeness")))
    return (
        named.join(F.broadcast(known), "family").withColumn("likeness", alike("notice")).where((F.col("likeness") >= LEAST_LIKENESS) & begins)
        .select(key, "paragraph", "family", "probability", "likeness", "notice")
    )


def background_sample(docs: DataFrame, rows: int = 500, text: str = "text") -> list[str]:
    """At most ``rows`` paragraphs of up to 300 characters that don't speak of licences,
    those of the smallest hashes: examples of ordinary text."""
    lines = docs.select(F.substring(F.element_at(F.split(F.col(text), "\n"), 1), 1, 300).alias("p"))
    plain = lines.where(~F.lower("p").rlike("licen[cs]e|copyright|public domain") & (F.length("p") > 20)).select(F.xxhash64("p").alias("h"), "p")
    return [r.p for r in plain.distinct().orderBy("h").limit(rows).collect()]


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return find_licences(docs, "doc_id", train(spark, background_sample(docs)))
