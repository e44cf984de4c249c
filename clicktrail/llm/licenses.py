"""License scans: names of licenses, and notices that resemble a template.

One word can make another license of a name, so names are matched word by word,
and where one holds another only the longer one counts.  Licenses that are often
given without their name are found by the paragraph that grants the rights.
These are long enough to be told apart by most of their words.

The search for such paragraphs is an exact set-similarity join between blocks of the texts
and a list of templates.  A block matches a template if it holds at least
`threshold` of the template's distinct words.  Template words are ordered by
how many documents hold them, rarest first.  A block that lacks all of a
template's first words in this order (its prefix) can't match, so only texts
with a prefix word are cut into blocks at all; then the number of template
words in the block, and the places of the shared ones in the order, rule out
more before the sets are intersected.  Templates are a parameter, not data, so
they travel in the plan and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.columns import alphanumeric_words

# Phrases that name a license, with the label each one gives.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Names as patterns over lower-case words with one space between them.
LICENSE_NAMES = {
    "cc-by-nc-sa": "creative commons attribution non ?commercial share ?alike|cc by nc sa",
    "cc-by-nc-nd": "creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd",
    "cc-by-nc": "creative commons attribution non ?commercial|cc by nc",
    "cc-by-sa": "creative commons attribution share ?alike|cc by sa",
    "cc-by-nd": "creative commons attribution no ?deriv(?:ative)?s|cc by nd",
    "cc-by": "creative commons attribution|cc by",
    "cc0": "creative commons zero|cc0",
    "lgpl": "(?:lesser|library) general public license",
    "agpl": "affero general public license",
    "gpl": "general public license",
    "mpl": "mozilla public license",
    "epl": "eclipse public license",
    "apache": "apache (?:software )?license",
    "mit": "mit license",
    "bsd": "bsd (?:[0234] clause )?(?:style )?license|bsd [234] clause",
    "isc": "isc license",
    "zlib": "zlib license",
    "boost": "boost software license",
    "artistic": "artistic license",
}
# Every name holds one of these words.
NAME_WORDS = ("license", "creative", "cc", "cc0", "bsd")
# Paragraphs that grant the rights without naming the license.
LICENSE_TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
            "list of conditions and the following disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
              "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                  "binary, for any purpose, commercial or non-commercial, and by any means"),
)
THRESHOLD = 0.8


def template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def words_by_rarity(words: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """`vocabulary` ordered by the number of documents that hold each word, rarest first.

    words: a column `words` with the words of each document.
    """
    known = F.array(*map(F.lit, vocabulary))
    held = words.select(F.explode(F.array_intersect("words", known)).alias("word"))
    counts = dict(held.groupBy("word").count().collect())  # at most one row per template word
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def phrase_places(words: Column, phrase: str) -> Column:
    """The positions, from 0, where the phrase's words stand one after another."""
    parts = phrase.split()

    def starts_here(word: Column, i: Column) -> Column:
        here = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            here = here & (F.get(words, i + k) == part)
        return F.when(here, i.cast("long"))

    places = F.filter(F.transform(words, starts_here), lambda i: i.isNotNull())
    return F.when(F.array_contains(words, parts[-1]), places).otherwise(F.array().cast("array<bigint>"))


def named_licenses(words: Column, phrases: Mapping[str, str]) -> Column:
    """The labels of the names and phrases in a text, without those that lie inside a longer one; null if none."""
    names = [*LICENSE_NAMES.items(), *((label, re.escape(phrase)) for phrase, label in phrases.items())]
    either = "|".join(f"(?:{pattern})" for _, pattern in names)
    # A longer name begins earlier or stands before the shorter one in the list.
    found = F.regexp_extract_all(F.array_join(words, " "), F.lit(rf"(?<![^ ])(?:{either})(?![^ ])"), F.lit(0))

    def label_of(name: Column) -> Column:
        return F.coalesce(*(F.when(name.rlike(f"^(?:{pattern})$"), F.lit(label)) for label, pattern in names))

    known = sorted({*NAME_WORDS, *(phrase.split()[-1] for phrase in phrases)})
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, known))), F.transform(found, label_of))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = LICENSE_PHRASES,
                  templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES, threshold: float = THRESHOLD,
                  text: str = "text") -> DataFrame:
    """`docs` without its text, and what was found in it.

    n_words, n_base (places of phrases), first_word and last_word (least and
    greatest such place; null if none), base_labels (of the phrases) and labels (of
    all phrases and matching templates, and of names that are not part of a longer
    one), both sorted arrays, score (the largest share of a template's
    words in one matching block, 1 for a name or phrase, else 0).
    Null and empty texts have no words and no labels.  Columns of `docs` with
    these names are replaced.
    """
    found_names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    token_sets = [(label, sorted(set(template_words(t)))) for label, t in templates]
    longest = max(len(template_words(t)) for _, t in templates)
    docs = docs.drop(*found_names, "words")
    words = docs.withColumn("words", alphanumeric_words(F.col(text))).drop(text)
    order = words_by_rarity(words, sorted({w for _, tokens in token_sets for w in tokens}))
    rank = {word: i for i, word in enumerate(order)}

    prefixes, matches = set(), []
    # Blocks overlap by half, so any run of up to `longest` words lies whole in one.
    block_starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words")), F.lit(longest))
    blocks = F.transform(block_starts, lambda start: F.array_intersect(
        F.array(*map(F.lit, order)), F.slice(F.col("words"), start, 2 * longest)))
    for label, tokens in token_sets:
        tokens = sorted(tokens, key=rank.get)
        need = math.ceil(threshold * len(tokens) - 1e-9)
        prefix = tokens[:len(tokens) - need + 1]
        prefixes.update(prefix)
        matches.append(F.struct(
            F.lit(label).alias("label"), F.array(*map(F.lit, tokens)).alias("tokens"),
            F.lit(need).alias("need"), F.array(*map(F.lit, prefix)).alias("prefix")))

    def share(block: Column, template: Column) -> Column:
        # The block keeps its template words in the same order, so what follows
        # the first shared word bounds the overlap.
        first = F.array_position(block, F.get(F.array_intersect(block, template["prefix"]), F.lit(0)))
        possible = (F.size(block) >= template["need"]) & F.arrays_overlap(block, template["prefix"]) & (
            F.size(block) - first + 1 >= template["need"])
        overlap = F.size(F.array_intersect(template["tokens"], block))
        return F.when(possible & (overlap >= template["need"]), overlap / F.size(template["tokens"]))

    candidate = F.arrays_overlap("words", F.array(*map(F.lit, sorted(prefixes))))
    best = F.filter(
        F.transform(F.array(*matches), lambda t: F.struct(
            t["label"].alias("label"),
            F.array_max(F.transform(F.col("_blocks"), lambda b: share(b, t))).alias("share"))),
        lambda m: m["share"].isNotNull())
    places = {phrase: phrase_places(F.col("words"), phrase) for phrase in phrases}
    found = words.withColumn("_blocks", F.when(candidate, blocks)).withColumns({
        "_similar": F.when(F.col("_blocks").isNotNull(), best),
        "_named": F.coalesce(named_licenses(F.col("words"), phrases), F.array().cast("array<string>")),
        "_places": F.array(*(F.struct(F.lit(label).alias("label"), places[phrase].alias("at"))
                             for phrase, label in phrases.items())),
    })
    all_places = F.flatten(F.transform("_places", lambda p: p["at"]))
    base = F.transform(F.filter("_places", lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    similar = F.coalesce(F.transform("_similar", lambda m: m["label"]), F.array().cast("array<string>"))
    return found.withColumns({
        "n_words": F.size("words").cast("long"),
        "_at": all_places,
        "base_labels": F.array_sort(F.array_distinct(base)),
    }).withColumns({
        "n_base": F.size("_at").cast("long"),
        "first_word": F.array_min("_at"),
        "last_word": F.array_max("_at"),
        "labels": F.array_sort(F.array_union(F.array_union("_named", similar), F.col("base_labels"))),
        "score": F.when((F.size("_at") > 0) | (F.size("_named") > 0), 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("_similar", lambda m: m["share"])), F.lit(0.0))),
    }).drop("words", "_blocks", "_similar", "_named", "_places", "_at")
