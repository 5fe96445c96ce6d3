"""Licence scan: find licence notices by their rarest words and check them in place.

Every notice is a template: its words in order, and a key phrase that must be there word
for word. All templates form one constant table of postings, which word stands where, so
another template adds a row to it and no new expression. The document frequency of the
template words over the whole corpus tells which of them are rare.

For each document that holds all words of a key phrase, the rarest template words that
stand in the document are looked up. Their places, less their places in the template, say
where the notice would start. A start on which two agree is compared word by word,
weighted by rarity, so a notice with a few words changed is still found.

Everything is column expressions: the texts are read once, only the words of documents
that may hold a notice are kept, and nothing but one narrow count is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.llm.corpus import read_corpus, stored

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
"""Label and words of the phrases that count wherever they stand."""

NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""", "unless required by applicable law"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("bsl-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license""", "any person or organization obtaining"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license"),
    ("gpl-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version.""", "either version 2"),
    ("gpl-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""", "either version 3"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""", "with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", "free and unencumbered software"),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software.""", "in no event will the authors be held liable"),
)
"""Label, wording and mandatory key phrase of the notices that are matched as a whole."""

NOTICE_FIELDS = "label: string, words: array<string>, weights: array<double>, phrase: array<string>, phrase_at: int, postings: array<struct<word: string, at: int>>"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 4
MIN_SCORE = 0.8


def _strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _stands_at(phrase: list[str], at: Column) -> Column:
    """Whether the words of ``phrase`` stand one after another from index ``at``."""
    return F.coalesce(reduce(lambda a, b: a & b, [F.get("words", at + k) == w for k, w in enumerate(phrase)]), F.lit(False))


def notice_words(text: str) -> list[str]:
    """The lower-cased words of a notice, as they are read from documents."""
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def licence_words(documents: DataFrame, notices: tuple = NOTICES) -> DataFrame:
    """Per document its word count, the licence words in it and, if it may hold a notice, all its words."""
    phrases = [p.split() for p in (*PHRASES.values(), *(key for _, _, key in notices))]
    vocabulary = sorted({w for _, text, _ in notices for w in notice_words(text)} | {w for p in phrases for w in p})
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    present = documents.select("doc_id", words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "words", F.array_intersect("words", _strings(vocabulary)).alias("present")
    )
    possible = F.exists(F.array(*map(_strings, phrases)), lambda phrase: F.size(F.array_except(phrase, "present")) == 0)
    return present.select("doc_id", "n_words", "present", F.when(possible, F.col("words")).alias("words"))


def word_rarity(scanned: DataFrame, notices: tuple = NOTICES) -> dict[str, float]:
    """Inverse document frequency of each word of the notices; as many numbers as they have words."""
    documents = scanned.count()
    counts = scanned.select(F.explode("present").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counts}
    words = {w for _, text, _ in notices for w in notice_words(text)}
    return {w: 1.0 + math.log((documents + 1) / (frequency.get(w, 0) + 1)) for w in words}


def notice_table(notices: tuple, rarity: dict[str, float]) -> Column:
    """All notices as one constant array; the postings of each run from its rarest word to its most common."""
    rows = []
    for label, text, key in notices:
        words, phrase = notice_words(text), key.split()
        total = sum(rarity[w] for w in words)
        rows.append({
            "label": label, "words": words, "weights": [rarity[w] / total for w in words], "phrase": phrase,
            "phrase_at": next(k for k in range(len(words)) if words[k : k + len(phrase)] == phrase),
            "postings": [{"word": words[k], "at": k} for k in sorted(range(len(words)), key=lambda k: (-rarity[words[k]], k))],
        })
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{NOTICE_FIELDS}>>")


def _places(phrase: list[str]) -> Column:
    """The index of the first word of every place of ``phrase``."""
    starts = F.filter("hits", lambda hit: (hit["word"] == phrase[0]) & _stands_at(phrase, hit["at"]))
    return F.transform(starts, lambda hit: hit["at"].cast("long"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def notice_score(notice: Column) -> Column:
    """Rarity-weighted share of a notice's words at its best place in the document, 0 without its key phrase."""

    def starts(posting: Column) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["word"] == posting["word"]), lambda hit: hit["at"] - posting["at"])

    def score(start: Column) -> Column:
        phrase = F.transform(notice["phrase"], lambda _, k: F.get("words", start + notice["phrase_at"] + k))
        found = F.transform(notice["words"], lambda word, k: F.when(F.get("words", start + k) == word, F.get(notice["weights"], k)).otherwise(0.0))
        return F.when(phrase == notice["phrase"], F.aggregate(found, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)

    def best(votes: Column) -> Column:
        agreed = F.array_distinct(F.filter(votes, lambda start, i: start == F.get(votes, i + 1)))
        return F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(agreed, score)), F.lit(0.0)))

    rarest = F.slice(F.filter(notice["postings"], lambda posting: F.array_contains("present", posting["word"])), 1, RARE_WORDS)
    return _with(F.sort_array(F.flatten(F.transform(rarest, starts))), best)


def scan_licences(documents: DataFrame, notices: tuple = NOTICES) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word``
    are the first words of the first and last of them (null without any). ``labels``
    adds the recognised ``notices`` to ``base_labels``; both are sorted and comma-joined,
    empty without any. ``score`` is that of the best notice, 1 for a fixed phrase. A
    null or empty text has no words; repeated rows are scanned each on its own. The time
    for a text grows in proportion to its length, also if it repeats one notice.
    """
    scanned = stored(licence_words(documents.select("doc_id", "text"), notices))
    rarity = word_rarity(scanned, notices)
    index = _strings(sorted({*rarity, *(w for p in PHRASES.values() for w in p.split())}))
    placed = F.transform("words", lambda w, at: F.struct(w.alias("word"), at.alias("at")))
    hits = scanned.withColumn("hits", F.filter(placed, lambda hit: F.array_contains(index, hit["word"])))
    possible = F.filter(notice_table(notices, rarity), lambda notice: F.size(F.array_except(notice["phrase"], "present")) == 0)
    scored = F.transform(possible, lambda notice: F.struct(notice["label"].alias("label"), notice_score(notice).alias("score")))
    found = hits.select("doc_id", "n_words", *[_places(phrase.split()).alias(label) for label, phrase in PHRASES.items()], F.when(F.col("words").isNotNull(), scored).alias("notices"))
    nowhere, unlabelled = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    all_places = F.concat(*[F.coalesce(F.col(f"`{label}`"), nowhere) for label in PHRASES])
    base = F.array_compact(F.array(*[F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in PHRASES]))
    noticed = F.transform(F.filter("notices", lambda notice: notice["score"] >= MIN_SCORE), lambda notice: notice["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform("notices", lambda notice: notice["score"]))
    return found.select(
        "doc_id", "n_words", all_places.alias("places"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce(noticed, unlabelled))).alias("labels"), best.alias("best"),
    ).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"), "base_labels", "labels",
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for licence notices."""
    return scan_licences(read_corpus(spark, tables_dir, "documents"))
