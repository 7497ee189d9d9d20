"""Licence scans: which licence families a text's paragraphs name.

A logistic regression over sparse word n-grams is trained on the notices
below and on paragraphs of the corpus, which stand for the unknown class.  Its
probabilities are calibrated on examples it has not seen.  A prediction counts
only if the words also hold most of a notice of that family.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftstats.llm.arrow_text import byte_bounded, flat_bytes, row_of, span_hashes, word_hashes, words
from riftstats.llm.sampling import bounded_sample

#: Usual notices of each licence family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0", "This project is available under the Apache 2.0 license"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Released under the BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["Dedicated to the public domain under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"],
    "epl": ["Licensed under the Eclipse Public License, version 2.0", "under the terms of the Eclipse Public License v. 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "reserved": ["Copyright. All rights reserved", "No part of this work may be reproduced without written permission"],
}
UNKNOWN = "unknown"
#: Documents in the training sample at most.
TRAINING_DOCUMENTS = 400
#: Words that turn a notice round when they stand inside it or up to so many words before it.
NEGATIONS, WORDS_BEFORE = ("not", "never", "longer", "cannot"), 4
BATCH_BYTES = 4 << 20
LONGEST_GRAM = 3
#: Least probability of a family, and least part of a notice's word pairs that a window must hold.
LEAST_PROBABILITY, LEAST_MATCH = 0.5, 0.6


def _plain(text: str) -> str:
    return re.sub(r"[^\w\s]+", " ", text)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are in the sorted array ``known``."""
    marks = np.zeros(1 << 16, dtype=bool)
    marks[known & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(marks[hashes & np.uint64(0xFFFF)])
    place = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
    return maybe[known[place] == hashes[maybe]]


def _words_of(texts: tuple[str, ...]) -> np.ndarray:
    """The hashes of some single words."""
    data, offsets = flat_bytes(pa.array(texts))
    first, end, _ = words(data, offsets)
    return word_hashes(data, first, end, lower=True)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and length of every word n-gram."""
    data, offsets = flat_bytes(column)
    first, end, rows = words(data, offsets)
    return _grams_of_words(word_hashes(data, first, end, lower=True), rows)


def _grams_of_words(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, stop, row, found = np.arange(len(names)), np.repeat(rows[1:], np.diff(rows)), row_of(rows), []
    for n in range(1, LONGEST_GRAM + 1):
        inner = at[at + n <= stop]
        hashes = names[inner] if n == 1 else span_hashes(names, inner, inner + n)
        found.append((hashes, row[inner], np.full(len(inner), n)))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


@dataclass(frozen=True)
class LicenceModel:
    """Weights of the known n-grams (sorted by hash) for each family, and the notices' word pairs."""

    families: list[str]
    openers: np.ndarray
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    notices: list[tuple[int, np.ndarray]]

    def probabilities(self, hashes: np.ndarray, paragraph: np.ndarray, count: int) -> np.ndarray:
        """The probability of each family for each paragraph; the last is the unknown class."""
        place = np.minimum(np.searchsorted(self.grams, hashes), len(self.grams) - 1)
        known = self.grams[place] == hashes
        pairs = np.unique(paragraph[known] * len(self.grams) + place[known])
        scores = np.tile(self.bias, (count, 1))
        np.add.at(scores, pairs // len(self.grams), self.weights[pairs % len(self.grams)])
        return _softmax(scores * self.sharpness)


def _softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def train_licences(documents: DataFrame, key: str = "doc_id", text: str = "text", max_documents: int = TRAINING_DOCUMENTS) -> LicenceModel:
    """Train on varied notices and on all lines of at most ``max_documents`` documents, chosen by a hash of their key.

    Notices that name some other licence in the same words are examples of the
    unknown class.
    """
    chance = np.random.default_rng(11)
    rows = documents.select(documents[key].cast("string").alias("key"), documents[text].alias("body")).where("key is not null")
    sample = bounded_sample(rows, "key", max_documents).select(F.split(F.coalesce("body", F.lit("")), "\n").alias("lines")).collect()
    lines = [_plain(line) for row in sample for line in row.lines if not re.search(r"(?i)licen[sc]e|copyright|rights|spdx|\bcc\b", line)]
    families = list(NOTICES)
    notices = [(i, _plain(t)) for i, family in enumerate(families) for t in NOTICES[family]]
    vocabulary = sorted({w for _, t in notices for w in t.split()})
    used = Counter(w for family in families for w in set(_plain(" ".join(NOTICES[family])).lower().split()))
    examples, labels = [], []
    for i, notice in notices:
        other = [w if used[w.lower()] > 2 or w.isdigit() else "other" for w in notice.split()]
        if "other" in other:  # the same words around another name
            examples += [" ".join(other)] * 12
            labels += [len(families)] * 12
        for _ in range(40):  # words around a notice, and now and then one missing
            around = [str(w) for w in chance.choice(vocabulary, 4)]
            kept = [w for w in notice.split() if chance.random() > 0.05]
            examples.append(" ".join([*around[: chance.integers(3)], *kept, *around[: chance.integers(3)]]))
            labels.append(i)
    for _ in range(800):  # the same words without their order name no licence
        examples.append(" ".join(chance.choice(vocabulary, chance.integers(1, 12))))
        labels.append(len(families))
    examples, labels = examples + lines, np.array(labels + [len(families)] * len(lines))
    of_notices = _grams(pa.array([t for _, t in notices]))
    grams = np.unique(of_notices[0])
    hashes, paragraph, _ = _grams(pa.array(examples))
    known = np.isin(hashes, grams)
    present = np.zeros((len(examples), len(grams)), np.float32)
    present[paragraph[known], np.searchsorted(grams, hashes[known])] = 1
    fitted = np.arange(len(examples)) % 4 != 0
    x, y = present[fitted], np.eye(len(families) + 1, dtype=np.float32)[labels[fitted]]
    weights, bias = np.zeros((len(grams), y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    for _ in range(300):
        error = (_softmax(x @ weights + bias) - y) / len(x)
        weights -= 2 * (x.T @ error + 1e-4 * weights)
        bias -= 2 * error.sum(axis=0)
    held, at = present[~fitted] @ weights + bias, labels[~fitted]
    losses = {s: -np.log(_softmax(held * s)[np.arange(len(at)), at] + 1e-12).mean() for s in np.geomspace(0.25, 8, 21)}
    pairs = [(i, np.unique(of_notices[0][(of_notices[1] == j) & (of_notices[2] == 2)])) for j, (i, _) in enumerate(notices)]
    openers = np.unique(of_notices[0][of_notices[2] == 1])
    return LicenceModel([*families, UNKNOWN], openers, grams, weights, bias, float(min(losses, key=losses.get)), pairs)


def _find_notices(column: pa.Array, model: LicenceModel) -> list[list[dict]]:
    """The notices in each text, in the order of their places.

    Words are compared in windows: whole lines, and stretches of a paragraph as
    long as a notice, one from each word pair that the notice holds.
    """
    plain = pc.replace_substring_regex(pc.fill_null(column, ""), r"[^\pL\pN_\s]+", " ")
    data, offsets = flat_bytes(plain)
    first, end, rows = words(data, offsets)
    found: list[list[dict]] = [[] for _ in range(len(column))]
    if len(first) < 2:
        return found
    names, row = word_hashes(data, first, end, lower=True), row_of(rows)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    number = breaks[first] - breaks[offsets[row]]
    new_row = row[1:] != row[:-1]
    line = np.concatenate([[0], np.cumsum(new_row | (number[1:] != number[:-1]))])
    paragraph = np.concatenate([[0], np.cumsum(new_row | (number[1:] > number[:-1] + 1))])
    at = _among(names[:-1], model.openers)
    at = at[paragraph[at] == paragraph[at + 1]]
    pair = span_hashes(names, at, at + 2)
    known = _among(pair, np.unique(np.concatenate([pairs for _, pairs in model.notices])))
    at, pair = at[known], pair[known]
    windows = []
    for family, pairs in model.notices:
        own = np.isin(pair, pairs)
        place, kind = at[own], pair[own]
        if len(place) < LEAST_MATCH * len(pairs):
            continue
        lines = np.unique(line[place])
        start = np.concatenate([place, np.searchsorted(line, lines)])
        stop = np.concatenate([np.minimum(place + len(pairs) + 1, np.searchsorted(paragraph, paragraph[place], side="right")), np.searchsorted(line, lines, side="right")])
        low, high = np.searchsorted(place, start), np.searchsorted(place, stop - 1)
        for i in np.flatnonzero(high - low >= LEAST_MATCH * len(pairs)):
            match = len(set(kind[low[i] : high[i]].tolist())) / len(pairs)
            if match >= LEAST_MATCH:
                windows.append((match, len(pairs), int(place[low[i]]), int(place[high[i] - 1]) + 2, family, int(start[i]), int(stop[i])))
    if not windows:
        return found
    start, stop = np.array([w[5] for w in windows]), np.array([w[6] for w in windows])
    bounds = np.concatenate([[0], np.cumsum(stop - start)])
    inside = np.repeat(start - bounds[:-1], stop - start) + np.arange(bounds[-1])
    hashes, window, _ = _grams_of_words(names[inside], bounds)
    probability = model.probabilities(hashes, window, len(windows))
    best = probability.argmax(axis=1)
    taken, denied = np.zeros(len(names), dtype=bool), np.isin(names, _words_of(NEGATIONS))
    # The closest notice names its words; others that share them are not reported.
    for i in sorted(range(len(windows)), key=lambda i: (-windows[i][0], -windows[i][1], -probability[i].max(), windows[i][2])):
        match, _, a, b, family, *_ = windows[i]
        if best[i] == family and probability[i, family] >= LEAST_PROBABILITY and not taken[a:b].any():
            taken[a:b] = True
            if denied[max(a - WORDS_BEFORE, np.searchsorted(paragraph, paragraph[a])) : b].any():
                continue
            found[row[a]].append({"family": model.families[family], "paragraph": int(number[a]), "probability": float(probability[i, family]), "match": match})
    return [sorted(f, key=lambda x: x["paragraph"]) for f in found]


def scan_licences(documents: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``licences`` of every row: ``family``, ``paragraph``, ``probability`` and ``match``.

    A notice may run over several lines of a paragraph, with comment marks
    before them; a line without words ends the paragraph.  ``paragraph`` is the
    number, from 0, of the line on which the notice begins, and ``match`` the
    part of its word pairs that the text holds.  A negated notice is none.  A null or empty text has no
    licences.  Null and repeated keys are kept; other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(_find_notices(batch.column("body"), model), pa.list_(pa.struct(
                [("family", pa.string()), ("paragraph", pa.int64()), ("probability", pa.float64()), ("match", pa.float64())])))], names=[key, "licences"])

    rows = documents.select(documents[key].alias("key"), documents[text].alias("body"))
    return rows.mapInArrow(scan, f"`{key}` {dict(documents.dtypes)[key]}, licences array<struct<family:string,paragraph:long,probability:double,match:double>>")
