"""Licence scans by sentence rules, with DataFrame functions only.

Sentences known from licence notices are searched for in a text whatever its
case, punctuation, spacing and line breaks.  A known sentence counts where it is a
whole sentence or stands on lines of its own.  The identifiers of the sentences found in a document, in
order, are then matched against rules: ordered lists of identifiers that make
up one licence notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_GNU = "is free software you can redistribute it and or modify it under the terms of the gnu {} license "
_FSF = "as published by the free software foundation "
#: Licences of the GNU family: identifier, name, version, date of the version.
_GNU_LICENSES = [
    ("GPL-2.0", "general public", "2", "june 1991"),
    ("GPL-3.0", "general public", "3", "29 june 2007"),
    ("LGPL-2.0", "library general public", "2", "june 1991"),
    ("LGPL-2.1", "lesser general public", "2 1", "february 1999"),
    ("LGPL-3.0", "lesser general public", "3", "29 june 2007"),
    ("AGPL-3.0", "affero general public", "3", "19 november 2007"),
]

#: Known sentences of licence notices: identifier, normalised wording.
SENTENCES = [
    ("all-rights", "all rights reserved"),
    ("apache-title", "apache license version 2 0 january 2004"),
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("apache-use", "you may not use this file except in compliance with the license"),
    ("apache-copy", "you may obtain a copy of the license at"),
    ("apache-copy", "you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("mit-notice", "released under the mit license"),
    ("mit-licensed", "licensed under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files the software to deal in the software without restriction including without "
     "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
     "and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("as-is", "the software is provided as is without warranty of any kind"),
    ("as-is", "the software is provided as is without warranty of any kind express or implied including but not limited "
     "to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
     "hereby granted"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
     "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc-grant", "permission to use copy modify and distribute this software for any purpose with or without fee is "
     "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl3-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl-free", "this program is free software you can redistribute it and or modify it"),
    ("gpl-hope", "this program is distributed in the hope that it will be useful but without any warranty"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met"),
    ("mpl-title", "mozilla public license version 2 0"),
    ("mpl-notice", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc0-title", "cc0 1 0 universal"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc-notice", "licensed under cc by nc 4 0"),
    ("cc-by-notice", "licensed under cc by 4 0"),
    ("cc-by-sa-notice", "licensed under cc by sa 4 0"),
] + [(name, f"gnu {kind} license version {version} {date}") for name, kind, version, date in _GNU_LICENSES] + [
    (name, f"this {work} {_GNU.format(kind)}{terms}")
    for name, kind, version, _ in _GNU_LICENSES for work in ("program", "library", "software", "file")
    for terms in (f"{_FSF}either version {version} of the license or at your option any later version",
                  f"version {version} {_FSF}".strip(), f"{_FSF}version {version}",
                  f"{_FSF}version {version} of the license")]

#: Rules: licence, and the sentence identifiers of its notice in order.
RULES = [
    ("all-rights-reserved", ["all-rights"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-use", "apache-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL", ["gpl-free", "gpl-hope"]),
    ("BSD", ["bsd-grant"]),
    ("MPL-2.0", ["mpl-title"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
] + [(name, [name]) for name, *_ in _GNU_LICENSES]

#: A sentence ends at a line end, or at a mark followed by white space.
SENTENCE_END = r"[.!?;]+(?=\s|$)|[\r\n]+"
#: Between two words, and what stands before and after a known sentence.
_GAP = r"[^\p{L}\p{N}]+"
_BEFORE = r"(?<=(?:^|[\r\n]|[.!?;]\s)[^\p{L}\p{N}]{0,40})"
_AFTER = r"(?=[^\p{L}\p{N}\r\n]{0,40}(?:[\r\n]|$)|[^\p{L}\p{N}\s]{0,9}[.!?;](?:[^\p{L}\p{N}\s]{0,9}\s|$))"


def normalised(text: Column) -> Column:
    """Lower case, with every run of characters other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(text), _GAP, " "))


def known_sentences(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SENTENCES, "sentence_id string, sentence string")


def _pattern(sentences: list[str]) -> str:
    """Any of the sentences, the longest that fits; sentences with the same first word share one branch."""
    heads: dict[str, list[str]] = {}
    for s in sorted(sentences, key=len, reverse=True):
        first, *rest = s.split()
        heads.setdefault(first, []).append("".join(_GAP + w for w in rest))
    branches = "|".join(f"{first}(?:{'|'.join(rests)})" for first, rests in heads.items())
    return rf"(?<![\p{{L}}\p{{N}}])(?={'|'.join(heads)}){_BEFORE}(?:{branches})(?![\p{{L}}\p{{N}}]){_AFTER}"


def license_sentences(docs: DataFrame, known: list[tuple[str, str]]) -> DataFrame:
    """``(row, doc_id, nth, sentence_id, at)``: the known sentences of each text, one row each, numbered in order.

    ``at`` counts sentences from 0; a known sentence is one, however many lines it takes.
    """
    pattern = _pattern([s for _, s in known])
    names = F.create_map(*[F.lit(x) for name, s in dict((s, n) for n, s in known).items() for x in (name, s)])
    hits = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.lower("text").alias("_text")) \
        .withColumn("_hits", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).where(F.size("_hits") > 0)
    # sentence ends in the text before each hit and after the one before it
    ends = F.transform(F.split("_text", pattern), lambda part: F.size(F.split(part, SENTENCE_END)) - 1)
    each = hits.select("row", "doc_id", F.posexplode(F.arrays_zip(F.col("_hits").alias("hit"), ends.alias("ends"))).alias("nth", "h")) \
        .where("h.hit is not null")
    so_far = Window.partitionBy("row").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return each.select("row", "doc_id", "nth", names[normalised(F.col("h.hit"))].alias("sentence_id"),
                       F.sum("h.ends").over(so_far).alias("at"))


def license_scan(docs: DataFrame, known: DataFrame | None = None, rules: list | None = None) -> DataFrame:
    """Licence notices found: ``(doc_id, license, n_matches, first_sentence)``, one row per document and licence.

    A rule matches where its identifiers follow each other in the document's
    list of known sentences, whatever unknown text stands between them.
    ``known`` is a small table ``(sentence_id, sentence)`` of normalised wordings.
    ``first_sentence`` is the position of the first match.  Texts that are null
    or hold no notice give no row; of repeated rows each counts as a text of its
    own and their matches add up by id; other columns are ignored.
    """
    table = SENTENCES if known is None else [tuple(r) for r in known.select("sentence_id", "sentence").collect()]
    rules = rules or RULES
    order = Window.partitionBy("row").orderBy("nth")
    following = F.array(*[F.lead("sentence_id", k).over(order) for k in range(max(len(ids) for _, ids in rules))])
    matched = F.array_compact(F.array(*[F.when(F.slice("ids", 1, len(ids)) == F.lit(ids), F.lit(name)) for name, ids in rules]))
    return license_sentences(docs, table).withColumn("ids", following).select("doc_id", "at", F.explode(matched).alias("license")) \
        .groupBy("doc_id", "license").agg(F.count("*").alias("n_matches"), F.min("at").cast("long").alias("first_sentence"))
