"""Licence notices in texts: fixed phrases, and blocks that contain most of a known notice.

The second part is an exact set-similarity join of text blocks with a handful of
notices. A block matches when it has at least ``threshold`` of a notice's
different words. Words are ordered by how many documents have them, rarest
first. A match must then have one of the notice's first words in that order
(prefix filter), enough words in all (length filter), and enough of the notice
left after the first shared word (positional filter). Few blocks pass, and those
are compared in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.columns import with_computed, workers_import_library

#: Lower-case ASCII letters, digits and all characters beyond ASCII, as UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A block ends at an empty line or with a line that ends a sentence or a heading.
BLOCK_END = re.compile(rb"\n\s*\n|(?<=[.:!?])\s*\n")

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening or central sentences of widespread licence notices.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GAP = rb"[^0-9a-z\x80-\xff]+"
_PHRASE = re.compile(
    rb"(?<![0-9a-z\x80-\xff])(?:" + b"|".join(b"(" + _GAP.join(p.encode().split()) + b")" for p in PHRASES) + rb")(?![0-9a-z\x80-\xff])"
)
_PHRASE_LABELS = list(PHRASES.values())

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("blocks", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()), T.StructField("containment", T.DoubleType())]))),
    ]
)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()  # of bytes, only A to Z change


class NoticeIndex:
    """The notices with their words in global order, ready to be searched for in blocks."""

    def __init__(self, notices: dict[str, str], frequency: dict[bytes, int], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be over 0 and at most 1")
        self.notices: list[tuple[str, list[bytes], int]] = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for label, notice in sorted(notices.items()):
            words = sorted(set(WORD.findall(_lower(notice))), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(threshold * len(words) - 1e-9)
            for place, word in enumerate(words[: len(words) - needed + 1]):
                self.prefixes.setdefault(word, []).append((len(self.notices), place))
            self.notices.append((label, words, needed))

    def matches(self, block: bytes) -> list[tuple[str, float]]:
        """Labels of the notices that the block contains, with the share of their words that it has."""
        words, first = set(WORD.findall(block)), {}
        for word in words & self.prefixes.keys():
            for notice, place in self.prefixes[word]:
                first[notice] = min(place, first.get(notice, place))
        found = []
        for notice, place in sorted(first.items()):
            label, ordered, needed = self.notices[notice]
            if len(words) >= needed and len(ordered) - place >= needed:
                shared = sum(w in words for w in ordered[place:])
                if shared >= needed:
                    found.append((label, shared / len(ordered)))
        return found


def scan(text: str | None, index: NoticeIndex) -> dict:
    """The fields of ``FOUND`` for one text."""
    lower = _lower(text)
    words = WORD.findall(lower)
    places, base, before, counted = [], set(), 0, 0
    for match in _PHRASE.finditer(lower):
        before, counted = before + len(WORD.findall(lower, counted, match.start())), match.start()
        places.append(before)
        base.add(_PHRASE_LABELS[match.lastindex - 1])
    blocks = []
    if not index.prefixes.keys().isdisjoint(words):
        start = characters = 0
        for end in [*(m.end() for m in BLOCK_END.finditer(lower)), len(lower)]:
            for label, containment in index.matches(lower[start:end]):
                blocks.append({"label": label, "start": characters, "containment": containment})
            characters, start = characters + len(lower[start:end].decode()), end
    labels = base | {b["label"] for b in blocks}
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": places[0] if places else None, "last_word": places[-1] if places else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        "score": 1.0 if base else max((b["containment"] for b in blocks), default=0.0), "blocks": blocks,
    }


def notice_word_frequency(docs: DataFrame, notices: dict[str, str]) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs. Tasks count; only the notices' words reach the driver."""
    wanted = {w for n in notices.values() for w in WORD.findall(_lower(n))}

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(wanted.intersection(WORD.findall(_lower(text))))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "docs"])

    counts = workers_import_library(docs.select("text")).mapInArrow(count, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {bytes(r["word"]): r["docs"] for r in counts.collect()}


def scan_licenses(docs: DataFrame, *, notices: dict[str, str] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """doc_id and the fields of ``FOUND`` for every whole text.

    ``n_base`` counts the places of fixed phrases, ``first_word`` and
    ``last_word`` number their smallest and largest starting word from 0 (null
    without one), ``blocks`` lists the blocks that contain a notice, with the
    character where each begins. ``score`` is 1 with a phrase, else the largest
    containment found, else 0. Null texts count as empty.
    """
    index = NoticeIndex(notices, notice_word_frequency(docs, notices), threshold)
    found = with_computed(docs.select("doc_id", "text"), "found", FOUND, ["text"], lambda texts: [scan(t, index) for t in texts])
    return found.select("doc_id", "found.*")
