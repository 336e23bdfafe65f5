"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams tells licence families apart and knows an
``unknown`` class for ordinary paragraphs. Its notices for training are made from short
templates, its ordinary paragraphs come from the corpus, and its probabilities are calibrated
on paragraphs kept back. A prediction is confirmed if the family's template fits better than all
others. Each run of lines is read once, so a notice may be wrapped over several.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import documents

#: Wordings of common notices by licence family, the most typical first.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
    ),
    "all rights reserved": ("All rights reserved.",),
}
UNKNOWN = "unknown"
#: Words that tell related licences apart. A notice is only confirmed with its template's own.
QUALIFIERS = frozenset(
    ("lesser", "library", "affero", "sa", "nc", "nd", "sharealike", "alike", "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives")
)
NEGATIONS = frozenset(("not", "never", "nor", "neither", "cannot", "isn", "aren", "wasn"))
#: Most paragraphs of the corpus that train the unknown class, and the longest of them in characters.
SAMPLE, SAMPLE_LENGTH = 3_000, 5_000
#: Share of a template's n-grams that a paragraph must hold to confirm it.
CONFIRMED = 0.8
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")


def _grams(words: Sequence[str]) -> Iterator[tuple[int, str]]:
    """Runs of one to three words, each with the place of its last word."""
    for i in range(len(words)):
        for n in range(1, min(3, i + 1) + 1):
            yield i, " ".join(words[i + 1 - n : i + 1])


def ngrams(paragraph: str) -> set[str]:
    """Runs of one to three words of a paragraph, in lower case."""
    return {gram for _, gram in _grams(_WORD.findall(paragraph.lower()))}


class Template(NamedTuple):
    """One wording of a family's notice."""

    family: str
    words: tuple[str, ...]
    grams: frozenset[str]

    def anchors(self) -> set[str]:
        """A few of its longest words: a text without all of them cannot hold enough of the template."""
        found: set[str] = set()
        left = self.grams
        for word in sorted(set(self.words), key=lambda w: (-len(w), w)):
            if len(left) < CONFIRMED * len(self.grams):
                break
            found.add(word)
            left = {gram for gram in left if word not in gram.split()}
        return found


_TEMPLATES = tuple(Template(f, tuple(_WORD.findall(w.lower())), frozenset(ngrams(w))) for f, ws in TEMPLATES.items() for w in ws)
_ANCHORS = tuple(sorted(set().union(*(t.anchors() for t in _TEMPLATES))))
_HOLDERS: dict[str, list[int]] = {}  # numbers of the templates that hold an n-gram
for _number, _template in enumerate(_TEMPLATES):
    for _gram in _template.grams:
        _HOLDERS.setdefault(_gram, []).append(_number)


class LicenceModel(NamedTuple):
    """Weights of the n-grams that matter, by class; the last class is ``unknown``."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    families: tuple[str, ...]
    #: Divides the scores so that probabilities match the accuracy on paragraphs kept back.
    temperature: float

    def classify(self, paragraph: str) -> tuple[str, float]:
        """Most probable family and its probability."""
        found = [self.weights[g] for g in ngrams(paragraph) if g in self.weights]
        score = (self.bias + sum(found)) / self.temperature
        chance = np.exp(score - score.max())
        best = int(np.argmax(chance))
        return self.families[best], float(chance[best] / chance.sum())


def template_similarity(paragraph: str, family: str) -> float:
    """Largest share of a template of ``family`` that the paragraph holds, in n-grams."""
    held = ngrams(paragraph)
    return max(len(held & t.grams) / len(t.grams) for t in _TEMPLATES if t.family == family)


class _Window:
    """Finds the stretches of words that hold most of one template, in one pass over its n-grams."""

    def __init__(self, template: Template):
        self.template, self.reach = template, len(template.words) * 3 // 2 + 2
        self.found: list[tuple[float, int, int]] = []  # share of the template, first and last word
        self._clear()

    def _clear(self) -> None:
        self.hits: deque[tuple[int, str]] = deque()
        self.counts: Counter[str] = Counter()
        self.best: tuple[int, int, int] | None = None

    def _drop(self) -> None:
        _, gram = self.hits.popleft()
        self.counts[gram] -= 1
        if not self.counts[gram]:
            del self.counts[gram]

    def add(self, place: int, gram: str) -> None:
        if self.best and place - self.best[1] >= self.reach:
            self.finish()
        while self.hits and place - self.hits[0][0] >= self.reach:
            self._drop()
        self.hits.append((place, gram))
        self.counts[gram] += 1
        held = len(self.counts)
        if held >= CONFIRMED * len(self.template.grams) and held > (self.best[0] if self.best else 0):
            while self.counts[self.hits[0][1]] > 1:  # what comes again later is not the start
                self._drop()
            self.best = (held, self.hits[0][0] - self.hits[0][1].count(" "), place)
            if held == len(self.template.grams):
                self.finish()

    def finish(self) -> None:
        if self.best:
            held, first, last = self.best
            self.found.append((held / len(self.template.grams), first, last))
            self._clear()


def _stretches(words: Sequence[str]) -> list[tuple[Template, float, int, int]]:
    """Stretches of words that hold most of a template; where some overlap, the one that fits best."""
    windows: dict[int, _Window] = {}
    for place, gram in _grams(words):
        for number in _HOLDERS.get(gram, ()):
            if number not in windows:
                windows[number] = _Window(_TEMPLATES[number])
            windows[number].add(place, gram)
    found = []
    for window in windows.values():
        window.finish()
        found += [(window.template, *stretch) for stretch in window.found]
    found.sort(key=lambda x: (-x[1], -len(x[0].words), x[2]))
    taken, kept = bytearray(len(words)), []
    for template, share, first, last in found:
        if not any(taken[first : last + 1]):
            taken[first : last + 1] = b"\1" * (last + 1 - first)
            kept.append((template, share, first, last))
    return kept


def _negated(text: str, start: int, words: Sequence[str], template: Template) -> bool:
    """Whether a stretch denies its notice, in its own words or in the three before it in the sentence."""
    before = _WORD.findall(re.split(r"[.;:!?]", text[max(0, start - 40) : start])[-1])[-3:]
    return len([w for w in [*before, *words] if w in NEGATIONS]) > len([w for w in template.words if w in NEGATIONS])


def notices(text: str, model: LicenceModel) -> list[tuple[int, int, str, float, float, bool]]:
    """First line, number of lines, family, probability, similarity and confirmation of a text's notices."""
    text = text.lower()
    if not any(anchor in text for anchor in _ANCHORS):
        return []
    out = []
    lines = text.split("\n")
    ends = [i for i, line in enumerate(lines) if not _WORD.search(line)]
    for start, end in zip([0, *[i + 1 for i in ends]], [*ends, len(lines)]):
        run = "\n".join(lines[start:end])
        if not any(anchor in run for anchor in _ANCHORS):
            continue
        places = [m.span() for m in _WORD.finditer(run)]
        words = [run[a:b] for a, b in places]
        breaks = [n - 1 for n in accumulate(len(line) + 1 for line in lines[start:end])]
        seen = set()
        for template, share, first, last in _stretches(words):
            a, b = bisect_left(breaks, places[first][0]), bisect_left(breaks, places[last][0])
            seen.update(range(a, b + 1))
            held = words[first : last + 1]
            if _negated(run, places[first][0], held, template):
                continue
            family, chance = model.classify(" ".join(held))
            same = QUALIFIERS.intersection(held) == QUALIFIERS.intersection(template.words)
            if family != UNKNOWN:
                out.append((start + a, b - a + 1, family, chance, share, same and family == template.family))
        for i, line in enumerate(lines[start:end]):
            if i not in seen and any(anchor in line for anchor in _ANCHORS):
                family, chance = model.classify(line)
                if family != UNKNOWN:
                    out.append((start + i, 1, family, chance, template_similarity(line, family), False))
    return sorted(out)


def _notices(rng: random.Random, ordinary: Sequence[str], copies: int = 60) -> list[tuple[str, str]]:
    """Training notices: templates with a word missing or among words of ordinary paragraphs."""
    filler = " ".join(ordinary[:500]).split() or ["text"]
    out = []
    for family, wordings in TEMPLATES.items():
        for wording in wordings:
            for _ in range(copies):
                words = wording.split()
                if len(words) > 8 and rng.random() < 0.3:
                    del words[rng.randrange(len(words))]
                around = [[rng.choice(filler) for _ in range(rng.choice((0, 0, 2, 12)))] for _ in range(2)]
                out.append((" ".join(around[0] + words + around[1]), family))
    return out


def train_licences(ordinary: Sequence[str], seed: int = 1) -> LicenceModel:
    """Fit the classifier on template notices and ``ordinary`` paragraphs of the corpus.

    Paragraphs of the corpus that already hold most of a template are left out. Weights are
    kept sparse by shrinking them towards zero at every step.
    """
    rng = random.Random(seed)
    ordinary = [p for p in ordinary if (held := ngrams(p)) and all(len(held & t.grams) < len(t.grams) / 2 for t in _TEMPLATES)]
    rows = _notices(rng, ordinary) + [(p, UNKNOWN) for p in ordinary]
    rows += [(" ".join(rng.sample(w.split(), len(w.split()) // 2)), UNKNOWN) for ws in TEMPLATES.values() for w in ws if len(w.split()) > 8]
    rng.shuffle(rows)
    families = (*TEMPLATES, UNKNOWN)
    names = sorted(set().union(*(ngrams(w) for ws in TEMPLATES.values() for w in ws)))
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names)), np.float32)
    for i, (paragraph, _) in enumerate(rows):
        x[i, [place[g] for g in ngrams(paragraph) if g in place]] = 1
    y = np.array([families.index(f) for _, f in rows])
    train, kept = np.arange(len(rows)) % 5 > 0, np.arange(len(rows)) % 5 == 0
    weights, bias = np.zeros((len(names), len(families)), np.float32), np.zeros(len(families), np.float32)
    target = np.eye(len(families), dtype=np.float32)[y]

    def chances(scores: np.ndarray) -> np.ndarray:
        found = np.exp(scores - scores.max(1, keepdims=True))
        return found / found.sum(1, keepdims=True)

    balance = (1 / np.maximum(np.bincount(y[train], minlength=len(families)), 1))[y[train]][:, None].astype(np.float32) / len(families)
    seen, wanted = x[train], target[train]
    for _ in range(400):
        error = (wanted - chances(seen @ weights + bias)) * balance
        weights += 4 * (seen.T @ error)
        bias += 4 * error.sum(0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 2e-4, 0)
    scores = x[kept] @ weights + bias
    loss = {t: -np.log(chances(scores / t)[np.arange(kept.sum()), y[kept]] + 1e-12).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0)}
    used = {n: weights[i] for n, i in place.items() if weights[i].any()}
    return LicenceModel(used, bias, families, min(loss, key=loss.get))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph`` number from 0, ``family`` and more.

    Paragraphs are the lines of a text; a notice wrapped over several has the number of its first,
    and ``lines`` counts them. ``probability`` is the model's; ``similarity`` is the share of the
    nearest template found in the notice. ``confirmed`` says that this is most of it, that no other
    family's template fits better, and that the words that tell related licences apart agree.
    Notices that are denied ("not licensed under ...") and the unknown class give no row, and neither
    do null, empty or very long texts without a notice. Every repeated row gives its own rows; an
    empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        schema = pa.schema({"doc_id": pa.int64(), "paragraph": pa.int64(), "lines": pa.int64(), "family": pa.string(), "probability": pa.float64(), "similarity": pa.float64(), "confirmed": pa.bool_()})
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                out += [(doc_id.as_py(), *notice) for notice in notices(text.as_py() or "", known)]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 7, schema)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, paragraph long, lines long, family string, probability double, similarity double, confirmed boolean")


def ordinary_paragraphs(docs: DataFrame, sample: int = SAMPLE, longest: int = SAMPLE_LENGTH) -> list[str]:
    """At most ``sample`` different paragraphs from anywhere in the texts, chosen by a hash of their place.

    Those of more than ``longest`` characters are left out, which bounds what reaches the driver.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.length("line").between(1, longest))
    # Twice as many as wanted are drawn on average, so that each task sends only a few to the driver.
    share = min(1.0, 2 * sample / max(lines.count(), 1))
    place = F.xxhash64("doc_id", "at", "line")
    drawn = lines.where(place.bitwiseAND(F.lit((1 << 40) - 1)) <= int(share * (1 << 40)))
    chosen = drawn.orderBy(place, "line").limit(sample)
    return sorted({row["line"] for row in chosen.collect()})


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all ``documents``."""
    docs = documents(spark, folder)
    return find_licences(docs, train_licences(ordinary_paragraphs(docs)))
