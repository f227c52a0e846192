"""Licences of files: notices compared with templates, then inherited from directories. Spark expressions only."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import stored

#: Usual notices and titles of public licences, by SPDX identifier.
TEMPLATES = (
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: Names of files whose licence holds for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
_TERM = r"[a-z0-9]+"
#: Comment marks that are words.
_COMMENT_WORD = r"(?im)^[ \t]*(rem|dnl)\b"
_COMMON = frozenset("a an and any are as at be by can for found from have in is it not of on or that the this to use version with without you your".split())


def _weights(templates) -> tuple[dict[str, float], float, list[tuple[int, str, dict[str, float]]]]:
    """Inverse document frequencies over the templates, that of unknown terms, and unit vectors."""
    terms = [Counter(re.findall(_TERM, text.lower())) for _, text in templates]
    holders = Counter(t for c in terms for t in c)
    rarity = {t: 1 + math.log((1 + len(terms)) / (1 + n)) for t, n in holders.items()}
    vectors = []
    for k, ((name, _), counts) in enumerate(zip(templates, terms)):
        vector = {t: (1 + math.log(n)) * rarity[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        vectors.append((k, name, {t: w / norm for t, w in vector.items()}))
    return rarity, 1 + math.log(1 + len(terms)), vectors


def _needed_terms(vector: dict[str, float], threshold: float) -> list[str]:
    """Terms of which a text must hold one to reach ``threshold`` with the template.

    What is left of a unit vector without these terms is shorter than the threshold, and
    bounds the cosine of any text that has none of them. That holds for any choice of terms;
    very short ones and then numbers and common English words come last, as many other texts have them.
    """
    needed, left = [], 1.0
    for term, weight in sorted(vector.items(), key=lambda x: (x[0] in _COMMON or x[0].isdigit(), len(x[0]) < 4, -x[1], x[0])):
        if left < threshold**2:
            break
        needed.append(term)
        left -= weight * weight
    return needed


def _fewest_terms(vector: dict[str, float], threshold: float) -> int:
    """Distinct terms that a text must share with the template, at least, to reach ``threshold``."""
    reached = 0.0
    for n, weight in enumerate(sorted(vector.values(), reverse=True), 1):
        reached += weight * weight
        if reached >= threshold**2 - 1e-9:
            return n
    return len(vector)


def _constant(value, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps({"value": value})), f"value {kind}")["value"]


def licence_texts() -> list[tuple[str, str]]:
    """Whole texts of licences, by SPDX identifier."""
    folder = packaged("armscope.llm").joinpath("licence_texts")
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def match_notices(files: DataFrame, id_col: str = "path", text: str = "text", threshold: float = 0.7, templates=TEMPLATES) -> DataFrame:
    """The best licence notice of each file that has one: ``path``, ``license`` and ``score``.

    Texts are compared by the cosine of their terms, weighted by the logarithm of their frequency
    times the inverse document frequency. Three kinds of text are compared:

    - each line, with every template;
    - each passage as long as a template that has one of its telling terms in the same place, with
      that template. Line breaks and comment marks are no terms, so wrapped headers are found
      however they are laid out;
    - each licence file as a whole, with the whole :func:`licence_texts`.

    Ties go to the name that sorts last. Only texts with the terms that a match needs are split
    into terms, which loses no match.
    """
    rarity, unknown, vectors = _weights([*templates, *licence_texts()])
    notices, spark = len(templates), files.sparkSession
    weights = spark.createDataFrame([(t, k, name, w) for k, name, v in vectors for t, w in v.items()], "weighed string, template int, license string, weight double")
    anchors: dict[str, list[dict[str, int]]] = {}
    sizes = []
    for (k, _, vector), (_, notice) in zip(vectors, templates):
        order = re.findall(_TERM, notice.lower())
        sizes.append({"size": len(order), "fewest": _fewest_terms(vector, threshold), "terms": sorted(vector)})
        telling = _needed_terms(vector, threshold)
        for place, term in enumerate(order):
            if term in telling:
                anchors.setdefault(term, []).append({"template": k, "place": place})
    needed = r"(?i)\b(" + "|".join(sorted(anchors)) + r")\b"
    places = _constant(anchors, "map<string,array<struct<template:int,place:int>>>")
    shapes = _constant(sizes, "array<struct<size:int,fewest:int,terms:array<string>>>")
    rarities = spark.createDataFrame(list(rarity.items()), "known string, rarity double")

    def unit(first, last, terms: Column) -> Column:
        """Terms to compare with the templates from ``first`` to ``last``."""
        number = lambda n: (n if isinstance(n, Column) else F.lit(n)).cast("int")
        return F.struct(number(first).alias("first"), number(last).alias("last"), terms.alias("terms"))

    split = lambda body: F.regexp_extract_all(F.lower(body), F.lit(f"({_TERM})"))
    lines = F.transform(F.filter(F.split("body", "\n"), lambda line: line.rlike(needed)), lambda line: unit(0, notices - 1, split(line)))

    def passage(at: Column, anchor: Column) -> Column:
        start = at - anchor["place"]
        size = shapes[anchor["template"]]["size"] + F.least(start, F.lit(0))
        return unit(anchor["template"], anchor["template"], F.slice("terms", F.greatest(start, F.lit(0)) + 1, size))

    anchored = F.filter(F.transform("terms", lambda term, at: F.struct(at.alias("at"), places[term].alias("anchors"))), lambda x: x["anchors"].isNotNull())
    alike = lambda u: F.size(F.array_intersect(u["terms"], shapes[u["first"]]["terms"])) >= shapes[u["first"]]["fewest"]
    around = lambda x: F.filter(F.transform(x["anchors"], lambda anchor: passage(x["at"], anchor)), alike)
    passages = F.array_distinct(F.flatten(F.transform(anchored, around)))
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.array(unit(notices, len(vectors) - 1, F.col("terms")))).otherwise(F.array())
    units = (
        files.select(F.col(id_col).alias("path"), F.col(text).alias("body"))
        .where(F.col("body").rlike(needed))
        .select("path", "body", split(F.regexp_replace("body", _COMMENT_WORD, "")).alias("terms"))
        .select("path", F.explode(F.concat(lines, passages, whole)).alias("of"))
        .withColumn("unit", F.monotonically_increasing_id())
    )
    # All that follows groups by unit, so the terms move once.
    terms = (
        units.select("path", "unit", "of.first", "of.last", F.explode("of.terms").alias("term"))
        .repartition("unit")
        .groupBy("path", "unit", "first", "last", "term")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(rarities), F.col("term") == F.col("known"), "left")
        .withColumn("value", (1 + F.log("n")) * F.coalesce("rarity", F.lit(unknown)))
    )
    norms = terms.groupBy("unit").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    scores = (
        terms.join(F.broadcast(weights), (F.col("term") == F.col("weighed")) & F.col("template").between(F.col("first"), F.col("last")))
        .groupBy("path", "unit", "template", "license")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
        .join(norms, "unit")
        .select("path", "license", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
        .where(F.col("score") >= threshold)
    )
    best = F.max(F.struct("score", "license"))
    return scores.groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.score")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, id_col: str = "path", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Licence of every file: its own notice's, or else that of the nearest directory above.

    Returns a row for each row of ``files``: ``path``, ``license``, ``score`` (the cosine of the
    notice), and ``source``: ``notice``, ``directory`` or NULL if no licence is found. A
    directory has the licence of the licence file in it; of several, that with the highest
    score, then the name that sorts last. Files with a NULL path get NULLs, NULL and empty
    texts have no notice, and rows that share a path share their best notice.

    Directories inherit, not files: only the distinct directories are paired with those
    above them, so a directory with a third of all files costs one row there.
    """
    own = stored(match_notices(files.where(F.col(id_col).isNotNull()), id_col, text, threshold), "notices")
    paths = files.select(F.col(id_col).alias("path"), _directory(F.col(id_col)).alias("directory"))
    granting = (
        own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.max(F.struct("score", "license")).alias("grant"))
    )
    parts = F.split("directory", "/")
    upward = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (
        paths.where("directory IS NOT NULL").select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(upward)).alias("above"))
        .join(granting, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.char_length("above").alias("depth"), "grant")).alias("nearest"))
        .select(F.col("directory").alias("of_directory"), F.col("nearest.grant").alias("grant"))
    )
    nearest = stored(nearest, "directories")
    own = own.select(F.col("path").alias("of_path"), F.struct("score", "license").alias("notice"))
    found = paths.join(own, F.col("path") == F.col("of_path"), "left").join(nearest, F.col("directory") == F.col("of_directory"), "left")
    best = F.coalesce("notice", "grant")
    source = F.when(F.col("notice").isNotNull(), "notice").when(F.col("grant").isNotNull(), "directory")
    return found.select("path", best["license"].alias("license"), best["score"].alias("score"), source.alias("source"))
