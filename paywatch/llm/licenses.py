"""Search for licence texts and notices by the Dice coefficient over word pairs."""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MIN_DICE = 0.8

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {} as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version.")

# Usual wordings of licence notices and of short licences, by SPDX identifier; the last one grants nothing.
LICENSES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 notice": GNU_NOTICE.format("General Public License", 3),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 notice": GNU_NOTICE.format("General Public License", 2),
    "LGPL-3.0 notice": GNU_NOTICE.format("Lesser General Public License", 3),
    "LGPL-2.1 notice": GNU_NOTICE.format("Lesser General Public License", "2.1"),
    "AGPL-3.0 notice": GNU_NOTICE.format("Affero General Public License", 3),
    "MPL-2.0 notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "No licence, rights reserved": "All rights reserved.",
}


# Words that tell licences of one family apart. A passage must hold those of its licence; it may hold
# other numbers, but no other of the names.
NAMES = ["affero", "lesser", "nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike"]
NUMBERS = [str(i) for i in range(10)]


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters and digits, as an array."""
    return F.split(F.btrim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")


def word_pairs(words: str) -> Column:
    """The pairs of neighbouring words, hashed, in their order; none for a single word."""
    return _pairs_of(F.col(words))


def _pairs_of(words: Column) -> Column:
    return F.when(F.size(words) < 2, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(words[i], words[i + 1])))


def find_licenses(spark: SparkSession, docs: DataFrame, licenses: Mapping[str, str] = LICENSES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """Finds licence texts in documents; one row per document and matching passage.

    Passages are the lines of a text, its blocks between blank lines, each counted once, and runs of
    words anywhere in it, so a notice may share its line or block with other text. Returns doc_id,
    license, dice and passage for the lines and blocks whose most similar licence reaches `min_dice`
    (of equally similar ones the first by name) and for the runs that reach it. A run is left out
    where a line, block or other run around it was found for the same licence or for one whose
    wording includes it. Null and empty texts have no passages. `licenses` is a fixed list that
    becomes part of the query.

    Relatives of a listed licence, such as another version, are very similar to it. A passage that lacks
    a version number of the licence, or differs in a word such as Lesser or ShareAlike, is left out.

    With d as the limit, a passage must hold d / (2 - d) of a licence's m word pairs; only documents
    that do are searched. The best run starts and ends with stretches of the licence's own pairs,
    as adding such a pair never makes it less similar, and holds at most (2 / d - 2) * m other pairs.
    These are counted as often as they occur.
    """
    known = [(r.name, r.pairs) for r in spark.createDataFrame(list(licenses.items()), "name string, text string")
             .withColumn("words", normalised_words(F.col("text"))).where("size(words) > 1")
             .select("name", F.array_distinct(word_pairs("words")).alias("pairs")).orderBy("name").collect()]
    sets = [set(pairs) for _, pairs in known]
    table = F.array(*(F.struct(
        F.lit(-i).alias("first"), F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"),
        F.lit(ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)).alias("least"),
        F.lit(floor(len(pairs) * (2 / min_dice - 2) + 1e-9)).alias("others"),
        F.array(*(F.lit(-j) for j, other in enumerate(sets) if sets[i] < other or sets[i] == other and j <= i))
        .alias("included_in")) for i, (name, pairs) in enumerate(known)))
    every_pair = F.array(*map(F.lit, sorted(set().union(*sets))))
    likely = (docs.select("doc_id", "text", normalised_words(F.col("text")).alias("words"))
              .select("doc_id", "text", word_pairs("words").alias("pairs"))
              .select("doc_id", "text", "pairs", F.array_intersect("pairs", every_pair).alias("held"))
              .select("doc_id", "text", F.explode(F.filter(F.array(F.struct("pairs", F.filter(
                  table, lambda x: F.size(F.array_intersect("held", x.pairs)) >= x.least).alias("known"))),
                  lambda x: F.size(x.known) > 0)).alias("doc"))
              .select("doc_id", "text", "doc.pairs", "doc.known"))
    for kind, ends in (("line", r"\n"), ("block", r"\n[ \t\r]*\n")):
        likely = _with_matches(likely, kind, ends, min_dice)
    found = F.expr("array_distinct(transform(filter(concat(line_match, block_match), x -> x IS NOT NULL), "
                   "x -> struct(x.license, x.dice, x.passage)))")
    return (_with_runs(likely, min_dice)
            .select("doc_id", F.explode(F.concat(found, "runs")).alias("found"))
            .select("doc_id", "found.license", "found.dice", "found.passage")
            .where(_tells_apart(licenses)))


def _tells_apart(licenses: Mapping[str, str]) -> Column:
    """Whether a passage holds the names and version numbers of its licence."""
    told = {name: set(re.findall(r"[^\W_]+", text.lower())) for name, text in licenses.items()}
    listed = lambda words: F.create_map(*(F.lit(x) for name, held in told.items()
                                          for x in (name, " ".join(sorted(held & set(words))))))
    words = normalised_words(F.col("passage"))
    held = lambda names: F.array_join(F.array_sort(F.array_intersect(words, F.array(*map(F.lit, names)))), " ")
    numbers = F.filter(F.split(F.element_at(listed(NUMBERS), F.col("license")), " "), lambda n: n != "")
    return ((held(NAMES) == F.element_at(listed(NAMES), F.col("license")))
            & (F.size(F.array_except(numbers, words)) == 0))


def _with_matches(docs: DataFrame, kind: str, ends: str, min_dice: float) -> DataFrame:
    """Adds the match of each line or block, null where none is similar, and each word's line or block."""
    return (docs.withColumn("parts", F.split("text", ends))
            .withColumn("part_words", F.transform("parts", normalised_words))
            .withColumn("part_pairs", F.transform("part_words", lambda x: F.array_distinct(_pairs_of(x))))
            .withColumn("best", F.expr("""transform(part_pairs, p -> array_max(transform(known, k -> struct(
                2 * size(array_intersect(p, k.pairs)) / (size(p) + size(k.pairs)) AS dice, k.first, k.license))))"""))
            .withColumn(f"{kind}_match", F.expr(f"""transform(best, (b, i) ->
                CASE WHEN b.dice >= {min_dice!r}D THEN struct(b.license, b.dice, parts[i] AS passage, b.first) END)"""))
            .withColumn(f"{kind}_of", F.expr(
                "flatten(transform(part_words, (w, i) -> array_repeat(i, IF(w[0] = '', 0, size(w)))))"))
            .drop("parts", "part_words", "part_pairs", "best"))


def _with_runs(docs: DataFrame, min_dice: float) -> DataFrame:
    """Adds the runs of words that are similar to a licence and not part of a greater match."""
    # Stretches of pairs that the licence holds: positions of their first and last pairs, each with
    # its number among the licence's pairs in the text.
    hits = """transform(known, k -> struct(k, transform(filter(sequence(0, size(pairs) - 1),
        i -> array_contains(k.pairs, pairs[i])), (i, n) -> struct(i AS at, n)) AS hits))"""
    stretches = """transform(hits, h -> struct(h.k,
        filter(h.hits, (x, n) -> coalesce(get(h.hits, n - 1).at < x.at - 1, true)) AS starts,
        filter(h.hits, (x, n) -> coalesce(get(h.hits, n + 1).at > x.at + 1, true)) AS ends))"""
    # The most similar run of each start, sorted by its end and of equal ends the most similar first.
    similar = f"""transform(stretches, s -> struct(s.k, array_sort(transform(filter(
        transform(s.starts, (a, n) -> array_min(transform(filter(slice(s.ends, n + 1, s.k.others + 1),
               b -> b.n - a.n + 1 >= s.k.least AND b.at - a.at - (b.n - a.n) <= s.k.others),
        b -> struct(-2 * size(array_intersect(slice(pairs, a.at + 1, b.at - a.at + 1), s.k.pairs))
                    / (size(array_distinct(slice(pairs, a.at + 1, b.at - a.at + 1))) + size(s.k.pairs)) AS less,
                    b.at AS until, a.at AS since)))),
        r -> r.less <= -{min_dice!r}D), r -> struct(r.until, r.less, r.since))) AS runs))"""
    # As many runs as fit beside each other: the one that ends first, then the next that starts after it.
    apart = """flatten(transform(similar, s -> transform(aggregate(s.runs, slice(s.runs, 1, 0),
        (kept, r) -> IF(coalesce(get(kept, size(kept) - 1).until < r.since, true), array_append(kept, r), kept)),
        r -> struct(s.k.first, s.k.license, s.k.included_in, -r.less AS dice, r.since, r.until))))"""
    alone = """filter(apart, r -> NOT (
        coalesce(line_of[r.since] = line_of[r.until + 1]
                 AND array_contains(r.included_in, line_match[line_of[r.since]].first), false)
        OR coalesce(block_of[r.since] = block_of[r.until + 1]
                    AND array_contains(r.included_in, block_match[block_of[r.since]].first), false)
        OR exists(apart, o -> o.first <> r.first AND o.since <= r.since AND o.until >= r.until
                              AND array_contains(r.included_in, o.first))))"""
    # The text's words with what follows them; an array of one array, so that it is made once a text.
    raw_words = F.array(F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}]+[^\p{L}\p{N}]*)"), F.lit(1)))
    runs = F.flatten(F.transform(raw_words, lambda raw: F.transform("alone", lambda r: F.struct(
        r.license.alias("license"), r.dice.alias("dice"), F.regexp_replace(
            F.array_join(F.slice(raw, r.since + 1, r.until - r.since + 2), ""), r"[^\p{L}\p{N}]+$", "")
        .alias("passage")))))
    for name, step in (("hits", F.expr(hits)), ("stretches", F.expr(stretches)), ("similar", F.expr(similar)),
                       ("apart", F.expr(apart)), ("alone", F.expr(alone)), ("runs", runs)):
        docs = docs.withColumn(name, step)
    return docs


def licensed_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return find_licenses(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
