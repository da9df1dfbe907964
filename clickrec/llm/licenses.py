"""Licence notices in texts, by their share of word pairs with known notices."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.text import filled, let

# Least Dice coefficient of two sets of word pairs that counts as the same notice.
LEAST = 0.8

# Kinds of Creative Commons licences: short name, long name, terms.
COMMONS = (
    ("BY", "Attribution", "permissive"), ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"), ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
# GNU licences: name, title, version, and what their notices call the work.
GNU = (
    ("GPL-2.0", "General", "2", "program"), ("GPL-3.0", "General", "3", "program"), ("AGPL-3.0", "Affero General", "3", "program"),
    ("LGPL-2.0", "Library General", "2", "library"), ("LGPL-2.1", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "Lesser General", "3", "library"),
)

# Licence, whether it allows commercial use and changes under other terms, and the notice.
NOTICES = (
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Licensed under the MIT License."),
    ("MIT", "permissive", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
     "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "permissive", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "permissive", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met:"),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
     "except in compliance with the License."),
    ("MPL-2.0", "copyleft", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "copyleft", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, "copyleft", f"This work is licensed under the GNU {title} Public License, version {version}.")
      for name, title, version, _ in GNU),
    *((name, "copyleft", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
       f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
       "any later version.") for name, title, version, work in GNU),
    *((f"CC-{kind}-{version}", terms, f"Licensed under CC {kind} {version}.")
      for kind, _, terms in COMMONS for version in ("2.0", "2.5", "3.0", "4.0")),
    *((f"CC-{kind}-{version}", terms, f"This work is licensed under a Creative Commons {title} {version} {scope} License.")
      for kind, title, terms in COMMONS
      for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))),
    ("CC0-1.0", "permissive", "Licensed under CC0 1.0."),
    ("CC0-1.0", "permissive", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "permissive", "To the extent possible under law, the author has waived all copyright and related or neighboring "
     "rights to this work."),
    ("proprietary", "restricted", "All rights reserved."),
)


def _lines(text: Column) -> Column:
    """The words of each line: runs of letters and digits, in lower case."""
    lines = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.transform(lines, lambda line: F.filter(F.split(line, " "), lambda word: word != ""))


def _pairs(words: Column) -> Column:
    """The pair of neighbouring words that starts at each word but the last."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1)))


def notice_table(notices=NOTICES) -> list[tuple[str, str, int, list[str]]]:
    """(licence, terms, number of words, distinct word pairs) of each notice, normalised like the texts."""
    table = []
    for name, terms, notice in notices:
        words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        table.append((name, terms, len(words), pairs))
    return table


def telling_words(table: list[tuple[str, str, int, list[str]]], least: float) -> list[str]:
    """Few words of which every passage that matches a notice holds at least one.

    A match shares at least size * least / (2 - least) of a notice's pairs. Words are added, long ones first as
    they are rare in other texts, until fewer pairs than that are without any of them.
    """
    chosen: list[str] = []
    for *_, pairs in table:
        free = [pair.split() for pair in pairs if not set(pair.split()) & set(chosen)]
        while free and len(free) >= len(pairs) * least / (2 - least):
            chosen.append(max(sorted({word for pair in free for word in pair}), key=len))
            free = [pair for pair in free if chosen[-1] not in pair]
    return chosen


def _strongest(found: Column, width: Column) -> Column:
    """The passages of which no better one covers half; those that may do so lie within ``width`` places in ``found``."""
    def beaten(x: Column, i: Column) -> Column:
        shared = lambda y: F.least(x["stop"], y["stop"]) - F.greatest(x["start"], y["start"])
        around = F.slice(found, F.greatest(i - width, F.lit(0)) + 1, 2 * width + 1)
        return F.exists(around, lambda y: (y["rank"] > x["rank"]) & (2 * shared(y) >= x["stop"] - x["start"]))

    return F.filter(found, lambda x, i: ~beaten(x, i))


def license_notices(docs: DataFrame, notices=NOTICES, least: float = LEAST) -> DataFrame:
    """(doc_id, licenses, terms, best, notices) for every row of ``docs``.

    A notice is looked for in every passage of its own length, line breaks ignored, and in those that end with
    a line, as a notice may be cut short there. ``notices`` lists the passages whose coefficient is ``least`` or
    more: line (from 0, where the passage starts), license, terms and dice. Of the passages that mostly overlap
    only the best one counts, so that it alone names the licence. ``terms`` is the strictest found: restricted,
    copyleft, permissive, or none. A null text has no notice. Other columns are not read, and nothing is shuffled.
    """
    table = notice_table(notices)
    # A match has at least ``fewest`` pairs of the notice and at most ``most`` pairs in all.
    fewest = [math.ceil(len(pairs) * least / (2 - least) - 1e-9) for *_, pairs in table]
    most = [int((length - 1) * (2 - least) / least + 1e-9) for _, _, length, _ in table]
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(terms).alias("terms"), F.lit(length - 1).alias("length"),
                               F.lit(low).alias("fewest"), F.lit(high).alias("most"), F.array(*map(F.lit, pairs)).alias("pairs"))
                      for (name, terms, length, pairs), low, high in zip(table, fewest, most, strict=True)])
    anywhere = sorted({pair for *_, pairs in table for pair in pairs})

    def passages(pairs: Column, line_of: Column, spots: Column, n: Column) -> Column:
        """The best passages for one notice, by start."""
        def scored(start: Column, length: Column) -> Column:
            own = F.slice(pairs, start + 1, length)
            dice = 2 * F.size(F.array_intersect(own, n["pairs"])) / (F.size(F.array_distinct(own)) + F.size(n["pairs"]))
            rank = F.struct(dice.alias("dice"), n["length"].alias("length"), (-start).alias("early"), n["license"].alias("license"))
            return F.struct(start.alias("start"), (start + length + 1).alias("stop"), rank.alias("rank"), n["terms"].alias("terms"))

        def best(start: Column) -> Column:
            ends = lambda k: F.coalesce(F.get(line_of, start + k) != F.get(line_of, start + k + 1), F.lit(True))
            lengths = F.filter(F.sequence(n["fewest"], n["most"]),
                               lambda k: (start + k <= F.size(pairs)) & ((k == n["length"]) | ends(k)))
            tried = F.transform(lengths, lambda k: scored(start, k))
            return F.element_at(F.array_sort(tried, lambda x, y: F.when(x["rank"] > y["rank"], -1).when(x["rank"] < y["rank"], 1)
                                             .otherwise(0)), 1)

        def among(hits: Column) -> Column:
            dense = F.filter(hits, lambda at, i: F.coalesce(F.get(hits, i + n["fewest"] - 1) - at < n["most"], F.lit(False)))
            found = F.filter(F.transform(dense, best), lambda x: x["rank"]["dice"] >= least)
            return let(found, lambda found: _strongest(found, n["most"] + 1))

        return let(F.transform(F.filter(spots, lambda s: F.array_contains(n["pairs"], s["pair"])), lambda s: s["at"]), among)

    def compared(lines: Column) -> Column:
        line_of = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(line))))
        # Places in a list of passages that can lie between two that overlap: each notice's own are half a passage apart.
        width = F.lit(sum(2 * (max(most) + 1) // low + 1 for low in fewest))

        def found(pairs: Column, line_of: Column) -> Column:
            spots = F.filter(F.transform(pairs, lambda pair, i: F.struct(i.alias("at"), pair.alias("pair"))),
                             lambda s: s["pair"].isin(anywhere))
            each = let(spots, lambda spots: F.flatten(F.transform(known, lambda n: passages(pairs, line_of, spots, n))))
            return F.transform(let(F.array_sort(each), lambda every: _strongest(every, width)), lambda x: F.struct(
                F.get(line_of, x["start"]).alias("line"), x["rank"]["license"].alias("license"), x["terms"].alias("terms"),
                x["rank"]["dice"].alias("dice")))

        return let(let(F.flatten(lines), _pairs), lambda pairs: let(line_of, lambda line_of: found(pairs, line_of)))

    # Cheap tests first: a text without any telling word matches no notice.
    lowered = F.lower(filled())
    able = reduce(or_, [F.contains(lowered, F.lit(word)) for word in telling_words(table, least)])
    none = F.array().cast("array<struct<line:int,license:string,terms:string,dice:double>>")
    found = docs.select("doc_id", F.when(able, let(_lines(filled()), compared)).otherwise(none).alias("notices"))
    has = lambda terms: F.exists("notices", lambda n: n["terms"] == terms)
    strictest = F.when(has("restricted"), "restricted").when(has("copyleft"), "copyleft").when(has("permissive"), "permissive")
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"]))).alias("licenses"),
                        F.coalesce(strictest, F.lit("none")).alias("terms"),
                        F.array_max(F.transform("notices", lambda n: n["dice"])).alias("best"), "notices")
