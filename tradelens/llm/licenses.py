"""Licences of files: notices compared with templates, then inheritance along the folder tree.

Licence files are compared whole with the full texts of known licences, and
the surroundings of licence words anywhere in a text with the usual notices,
both by the cosine of sparse TF-IDF vectors over the templates' terms. A file
without a notice takes the licence of the nearest folder above it that holds a
licence file. Everything runs as
DataFrame expressions and joins; texts are read once and never shuffled.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

#: Usual wordings of licence notices.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy under the MIT license"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "Distributed under the BSD 3-Clause License"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "proprietary": ["All rights reserved"],
}
#: Stands in many licences too, so it counts only where no other licence is named.
WEAKEST = "proprietary"
TEXTS = Path(__file__).with_name("license_texts")
WORDS = "(?i:licen[cs]e|rights reserved|hereby granted)"
NOTICE = f"[^\\n]{{0,100}}{WORDS}[^\\n]{{0,100}}"
#: Notices are often wrapped, with the version on the next line.
WRAPPED = f"{NOTICE}\\n[^\\n]{{1,100}}"
LICENSE_FILE = "(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def full_texts() -> dict[str, list[str]]:
    """The whole texts of common licences by name."""
    return {path.stem: [path.read_text()] for path in sorted(TEXTS.glob("*.txt"))}


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+(?:[.][0-9]+)*"), F.lit(0))


def _weighted(terms: DataFrame, rarity: DataFrame, key: str) -> DataFrame:
    """(key, term, weight) with vectors of length one, from one row per occurrence of a term."""
    weights = terms.groupBy(key, "term").count().join(rarity, "term").withColumn("weight", (1 + F.log("count")) * F.col("rarity"))
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_notices(notices: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """The best licence of each distinct ``notice`` with its ``similarity``, where that is at least ``least``."""
    listed = [{"template": n, "license": name, "text": text} for n, (name, text) in enumerate((k, t) for k, texts in templates.items() for t in texts)]
    kind = "array<struct<template: int, license: string, text: string>>"
    known = notices.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(listed)), kind)))
    template_terms = known.select("template", F.explode(_terms(F.col("text"))).alias("term"))
    texts = notices.groupBy("notice").agg(F.count(F.lit(1)).alias("n"))
    terms = texts.select("notice", "n", F.explode(_terms(F.col("notice"))).alias("term")).join(template_terms.select("term").distinct(), "term", "left_semi")
    total = texts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    held = terms.distinct().groupBy("term").agg(F.sum("n").alias("held"))
    # Terms that no notice holds are the rarest; the total is a single row.
    rarity = template_terms.select("term").distinct().join(held, "term", "left").join(F.broadcast(total)).select(
        "term", (F.log((1 + F.col("total")) / (1 + F.coalesce("held", F.lit(0)))) + 1).alias("rarity")
    )
    rarity = stored(rarity, "license-terms")
    left, right = _weighted(terms.select("notice", "term"), rarity, "notice"), _weighted(template_terms, rarity, "template")
    products = left.join(right.withColumnRenamed("weight", "other"), "term").groupBy("notice", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("similarity"))
    best = products.where(F.col("similarity") >= least).join(known.select("template", "license"), "template")
    return best.groupBy("notice").agg(F.max(F.struct("similarity", "license")).alias("best")).select("notice", "best.license", "best.similarity")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, texts: dict[str, list[str]] | None = None, least: float = 0.8, least_whole: float = 0.9) -> DataFrame:
    """One row per row of ``files`` (path, text): path, license, similarity and inherited_from.

    A licence file that is as a whole like one of ``texts`` (by default
    :func:`full_texts`) has that licence. Otherwise the notice most like a
    template decides, and "all rights reserved" counts only without another;
    ties go to the later name. A file without any of these inherits from the
    licence file in the nearest folder at or above its own, named in
    ``inherited_from`` (empty at the top). Where a folder has several licence
    files, whole texts count before notices, then the most similar. ``license``
    is null if nothing applies. A null text has no notice, and a row without a
    path inherits nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<string>")
    notices = F.when(text.rlike(WORDS), F.array_distinct(F.concat(cut(NOTICE), cut(WRAPPED)))).otherwise(none)
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.array(text)).otherwise(none)
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    read = files.select("path", folder.alias("folder"), notices.alias("notices"), whole.alias("whole"))
    # Rows of one path are told apart by what they say.
    said = F.when(F.size("notices") + F.size("whole") > 0, F.xxhash64("notices", "whole"))
    read = stored(read.withColumn("said", said), "notices")

    own = []
    for column, known, similar in (("notices", templates, least), ("whole", full_texts() if texts is None else texts, least_whole)):
        pieces = read.select("path", "said", F.explode(column).alias("notice"))
        rank = F.lit(2) if column == "whole" else F.when(F.col("license") == WEAKEST, 0).otherwise(1)
        found = pieces.join(match_notices(pieces.select("notice"), known, similar), "notice")
        own.append(found.select("path", "said", F.struct(rank.alias("rank"), "similarity", "license").alias("own")))
    own = own[0].union(own[1]).groupBy("path", "said").agg(F.max("own").alias("own"))
    own = stored(own.select(F.col("path").alias("own_path"), F.col("said").alias("own_said"), "own"), "own-licenses")

    is_license = own.where(F.col("own_path").rlike(LICENSE_FILE))
    holders = is_license.select(F.regexp_replace("own_path", "/?[^/]*$", "").alias("holder"), "own").groupBy("holder").agg(F.max("own").alias("given"))
    folders = read.select("folder").where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = folders.select("folder", F.explode(F.array_distinct(above)).alias("holder")).join(holders, "holder")
    nearest = inherited.groupBy("folder").agg(F.max(F.struct(F.length("holder").alias("depth"), "holder", "given")).alias("near"))

    same = F.col("path").eqNullSafe(F.col("own_path")) & (F.col("said") == F.col("own_said"))
    with_own = read.where("said is not null").join(own, same, "left").select("path", "folder", "own")
    without = read.where("said is null").select("path", "folder", F.lit(None).cast(own.schema["own"].dataType).alias("own"))
    license_of = F.coalesce("own", "near.given")
    return with_own.union(without).join(nearest, "folder", "left").select(
        "path",
        license_of["license"].alias("license"),
        license_of["similarity"].alias("similarity"),
        F.when(F.col("own").isNull(), F.col("near.holder")).alias("inherited_from"),
    )
