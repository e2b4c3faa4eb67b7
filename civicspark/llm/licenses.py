"""License notices in documents, recognised by how well known wordings help to compress them.

Around every phrase that speaks of rights, a block of words is cut out, across line breaks. It is compressed by itself and with
each known wording as a raw dictionary. Wordings are tried in the order of the bytes they save. The first one that some
stretch of the block repeats with few changed words is the notice; the words that name the license must all be there. What is left of
the block is searched again. A line of its own, such as a heading, may differ more than a stretch of running text, where a
license may just be mentioned. Denied licenses ("not released under") are no notices. SPDX tags name their licenses themselves.
"""

from __future__ import annotations

import bisect
import difflib
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Usual wordings of license notices, with the words that name the license.
WORDINGS = [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "permission granted free charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "apache 2.0", "Licensed under Apache 2.0."),
    ("GPL-2.0", "gnu general public 2", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "gnu general public 3", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "gnu lesser 3", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "gnu affero 3", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", "gnu general public 2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "gnu general public 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "gnu lesser 2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "gnu lesser 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "gnu affero 3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "redistribution source binary", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "mozilla 2.0", "Licensed under the Mozilla Public License 2.0."),
    ("BSD-3-Clause", "bsd 3-clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "bsd 2-clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "isc", "Licensed under the ISC License."),
    ("ISC", "permission fee granted appear", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "permission fee granted", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSL-1.0", "boost 1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "permission granted organization accompanying", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("EPL-1.0", "eclipse 1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "eclipse 2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Zlib", "permission granted anyone alter", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("Unlicense", "unencumbered public domain", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-3.0", "cc by 3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-SA-3.0", "cc by-sa 3.0", "Licensed under CC BY-SA 3.0."),
    ("CC-BY-SA-3.0", "commons attribution-sharealike 3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-SA-4.0", "commons attribution-sharealike 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "commons attribution 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "cc by 4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "cc by-sa 4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "cc by-nc 4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "cc0", "Dedicated to the public domain under CC0 1.0."),
    ("proprietary", "all rights reserved", "All rights reserved."),
]
LEVEL = 12  # lower levels miss matches with short wordings
CANDIDATE = r"(?i)licen[sc]e|copyright|rights reserved|permission (?:is|to use)\b|redistribution and use|public\s+domain|creative commons"
DENIALS = {"not", "never", "neither", "nor", "longer", "isn", "aren", "wasn", "weren"}  # "isn't" is read as "isn" and "t"
WORD = re.compile(r"(?!v[0-9])[a-z0-9]+(?:[.\-][a-z0-9]+)*", re.IGNORECASE | re.ASCII)
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)


def words_of(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def differences(known: list[str], given: list[str]) -> tuple[list[str], list[str]]:
    """Words missing from ``known`` and words added to it."""
    missing, added = [], []
    for change, a, b, c, d in difflib.SequenceMatcher(None, known, given, autojunk=False).get_opcodes():
        if change != "equal":
            missing += known[a:b]
            added += given[c:d]
    return missing, added


def nearest_stretch(known: tuple[str, ...], naming: frozenset[str], given: tuple[str, ...], budget: int) -> tuple[int, int] | None:
    """Start and end of the part of ``given`` with the fewest changed words from ``known``; None above the budget.

    The words in ``naming`` must not change.
    """
    if len(set(known) - set(given)) > budget or not naming <= set(given):
        return None
    row = [(0, j) for j in range(len(given) + 1)]
    for word in known:
        change = budget + 1 if word in naming else 1
        after = [(row[0][0] + change, row[0][1])]
        for j, other in enumerate(given):
            kept = row[j][0] + (0 if word == other else change), row[j][1]
            after.append(min(kept, (row[j + 1][0] + change, row[j + 1][1]), (after[j][0] + 1, after[j][1])))
        row = after
    changed, end = min((cost, j) for j, (cost, _) in enumerate(row))
    return (row[end][1], end) if changed <= budget else None


class Recogniser:
    """Finds the notices of whole texts and remembers the blocks that it has seen."""

    def __init__(self, wordings=WORDINGS, most_changed: float = 0.3, most_changed_line: float = 0.4):
        import zstandard

        self.names = [(name, tuple(words_of(wording)), frozenset(naming.split())) for name, naming, wording in wordings]
        self.most_changed, self.most_changed_line = most_changed, most_changed_line
        # a block reaches this far to both sides of a phrase, so it holds any notice with that phrase
        self.reach = max(len(known) + int(most_changed * len(known)) for _, known, _ in self.names)
        self.alone = zstandard.ZstdCompressor(level=LEVEL)
        self.helped = []
        for _, _, wording in wordings:
            dictionary = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.helped.append(zstandard.ZstdCompressor(dict_data=dictionary))
        self.in_block = lru_cache(100_000)(self._in_block)
        self.in_line = lru_cache(100_000)(self._in_line)

    def ranked(self, block: str) -> list[tuple[float, int]]:
        """(share of the compressed size saved, wording) of all wordings that help to compress a block, best first."""
        data = block.lower().encode(errors="replace")
        alone = len(self.alone.compress(data))
        saved = [(1 - len(c.compress(data)) / alone, k) for k, c in enumerate(self.helped)]
        return sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], s[1]))

    def confirmed(self, words: tuple[str, ...]) -> tuple[int, int, float, int] | None:
        """Start and end of the stretch that repeats the best confirmed wording, the share saved, and the wording."""
        for saved, k in self.ranked(" ".join(words)):
            _, known, naming = self.names[k]
            if found := nearest_stretch(known, naming, words, int(self.most_changed * len(known))):
                added = differences(list(known), list(words[found[0]:found[1]]))[1]
                if DENIALS.isdisjoint([*words[max(found[0] - 4, 0):found[0]], *added]):
                    return *found, saved, k
        return None

    def _in_block(self, words: tuple[str, ...]) -> tuple[int, int, tuple] | None:
        """First and last word and the notice of the best confirmed wording in a block."""
        held = set(words)
        if not any(naming <= held for _, _, naming in self.names) or not (found := self.confirmed(words)):
            return None
        # ranked again on the stretch alone, where other words can't favour a similar wording
        low, high = found[:2]
        start, end, saved, k = self.confirmed(words[low:high]) or (0, high - low, *found[2:])
        name, known, _ = self.names[k]
        return low + start, low + end - 1, (name, saved, *differences(list(known), list(words[low + start:low + end])))

    def _in_line(self, line: str) -> tuple | None:
        """The notice that a whole line is."""
        given = words_of(line)
        held = set(given)
        if not any(naming <= held for _, _, naming in self.names):
            return None
        for saved, k in self.ranked(line):
            name, known, naming = self.names[k]
            if naming <= held:
                missing, added = differences(list(known), given)
                if max(len(missing), len(added)) <= self.most_changed_line * len(known) and DENIALS.isdisjoint(added):
                    return name, saved, missing, added
        return None

    def notices(self, text: str) -> list[tuple[int, str, float | None, list[str], list[str]]]:
        """(line, license, saved, missing, added) of every notice, in the order of the text."""
        spans = [m.span() for m in WORD.finditer(text)]
        starts, words = [a for a, _ in spans], [text[a:b].lower() for a, b in spans]
        taken: list[tuple[int, int]] = []  # first and last word of what is settled, in order
        found: list[tuple[int, tuple]] = []

        def word_at(place: int) -> int:
            return max(bisect.bisect(starts, place) - 1, 0)

        def gap(at: int) -> tuple[int, int] | None:
            """The free words around a word: the first one, and the one after the last."""
            i = bisect.bisect(taken, (at, len(words)))
            if i and taken[i - 1][1] >= at:
                return None
            return taken[i - 1][1] + 1 if i else 0, taken[i][0] if i < len(taken) else len(words)

        for tag in SPDX_TAG.finditer(text):
            names = re.sub(r"(?i)\sWITH\s+\S+|[()]", " ", tag[1])
            for name in dict.fromkeys(re.sub(r"(?i)(-only|-or-later|\+)?\.?$", "", n) for n in re.split(r"(?i)\s+(?:AND|OR)\s+", names.strip())):
                found.append((tag.start(), (name, None, [], [])))
            taken.append((word_at(tag.start()), word_at(tag.end() - 1)))
        phrases = [word_at(m.start()) for m in re.finditer(CANDIDATE, text)]
        for at in phrases:
            while free := gap(at):
                low, high = max(free[0], at - self.reach), min(free[1], at + self.reach)
                if not (notice := self.in_block(tuple(words[low:high]))):
                    break
                bisect.insort(taken, (low + notice[0], low + notice[1]))
                found.append((starts[low + notice[0]], notice[2]))
        start, line_starts = 0, []
        for line in text.split("\n"):
            line_starts.append(start)
            if re.search(CANDIDATE, line) and (first := bisect.bisect_left(starts, start)) < len(starts):
                free = gap(first)
                if free and free[1] > word_at(start + len(line)) and (notice := self.in_line(line)):
                    found.append((start, notice))
            start += len(line) + 1
        return [(bisect.bisect(line_starts, at) - 1, *notice) for at, notice in sorted(found, key=lambda f: f[0])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    recogniser = Recogniser()
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int64()), ("license", pa.string()), ("saved", pa.float64()), ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])
    for batch in batches:
        rows = [(doc_id, *notice) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for notice in recogniser.notices(text.as_py())]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)], schema=schema)


def license_notices(docs: DataFrame) -> DataFrame:
    """Every known license notice in a document: a line of its own, part of a line, or wrapped over several.

    Returns ``doc_id``, ``line`` (from 0, where the notice starts), ``license``, ``saved`` (share of the compressed size saved by the wording, null for an SPDX tag) and the words ``missing`` from
    the known wording and ``added`` to it. Documents without a notice, and null or empty texts, have no row. Repeated
    rows are each reported, rows without ``doc_id`` with a null one.
    """
    speaking = docs.filter(F.col("text").rlike(CANDIDATE)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return speaking.mapInArrow(_scan, "doc_id long, line long, license string, saved double, missing array<string>, added array<string>")
