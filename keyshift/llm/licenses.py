"""License scans by patience alignment.

License notices are found even where words were changed, added or left out. A stretch of text is
aligned with a notice's template: words that occur once in both are anchors, the longest increasing
run of anchors is kept, and the gaps between them are aligned in the same way. The share of the
template's words that find a partner is its coverage, which decides.

Many notices differ only in the license's name, variant or version. A template marks these phrases
with braces, and they must stand in the text word for word. Whole license texts are templates too,
so that coverage tells apart licenses that begin alike.

Only stretches around a marked phrase are aligned. A template without one that is covered to a share
``c`` has lost at most ``1 - c`` of its words, so at least one of its longest words remains if one
more is looked for than may be lost.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import read_table, split_words, texts

LEAST_COVERAGE = 0.8
_EDGES = b"!\"'(),-.:;?[]<>*#/"

# What tells a whole license text from others that share most of its words; may be empty.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0,",
    "BSD-2-Clause": "",
    "BSD-3-Clause": "endorse or promote products",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2,",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3,",
    "ISC": "",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1,",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3,",
    "MIT": "",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
        "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
        "AGPL-3.0": ("Affero General", "3")}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _whole_text(name: str, title: str) -> str:
    text = " ".join(files("keyshift.llm").joinpath("license_texts", f"{name}.txt")
                    .read_text("utf-8").split())
    return text.replace(title, f"{{{title}}}", 1) if title else text


def _notices() -> dict[str, list[str]]:
    """Whole texts, and notices by which works name their license, by SPDX identifier."""
    found = defaultdict(list, {name: [_whole_text(name, t)] for name, t in _TITLES.items()})
    found["Apache-2.0"] += [
        "Licensed under the {Apache License}, Version {2.0}.",
        "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this "
        "file except in compliance with the License."]
    found["MPL-2.0"] += ["This Source Code Form is subject to the terms of the {Mozilla Public "
                         "License}, v. {2.0}."]
    for name, title in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"),
                        ("BSD-3-Clause", "BSD 3-Clause")):
        found[name].append(f"Released under the {{{title}}} License.")
    for name, (kind, version) in _GNU.items():
        title = f"{{GNU {kind} Public License}}"
        found[name] += [
            f"This work is licensed under the {title}, version {{{version}}}.",
            f"This work is licensed under the {title} {{v{version}}}.",
            f"This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation, either version "
            f"{{{version}}} of the License"]
    for short, long in _CREATIVE_COMMONS.items():
        found[f"CC-{short}-4.0"] += [
            f"Licensed under {{CC {short} 4.0}}.",
            f"This work is licensed under a {{Creative Commons {long} 4.0}} International License."]
    return dict(found)


NOTICES = _notices()

_SCHEMA = ("doc_id long, n_notices int, "
           "notices array<struct<license:string,start:int,end:int,coverage:double>>")


def _bare(text: bytes) -> list[bytes]:
    return [w.strip(_EDGES) for w in split_words(text, lower=True)]


def patience_alignment(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of equal words of ``a`` and ``b``, increasing in both."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        pairs = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        # longest increasing run: the smallest end of a run of each length, with links back
        ends: list[int] = []
        last: list[int] = []
        back: list[int] = []
        for n, (_, j) in enumerate(pairs):
            length = bisect.bisect_left(ends, j)
            back.append(last[length - 1] if length else -1)
            ends[length:length + 1], last[length:length + 1] = [j], [n]
        n = last[-1] if last else -1
        while n >= 0:
            i, j = pairs[n]
            found.append((i, j))
            todo.append((i + 1, a1, j + 1, b1))
            a1, b1, n = i, j, back[n]
        if pairs:
            todo.append((a0, a1, b0, b1))
    return sorted(found)


class NoticeScanner:
    """Finds notices in texts."""

    def __init__(self, notices: dict[str, list[str]], least_coverage: float):
        self.least = least_coverage
        self.templates: list[tuple[str, list[bytes], list[tuple[int, int]]]] = []
        # by the longest word of a phrase: template, place of the phrase, place of the word in it
        self.hooks: dict[bytes, list[tuple[int, int, int, list[bytes]]]] = defaultdict(list)
        for t, (name, text) in enumerate((n, text) for n, those in notices.items()
                                         for text in those):
            words: list[bytes] = []
            marked = []
            for i, part in enumerate(re.split(r"[{}]", text)):
                start = len(words)
                words += [w for w in _bare(part.encode()) if w]
                if i % 2:
                    marked.append((start, len(words)))
            self.templates.append((name, words, marked))
            lost = int(len(words) * (1 - least_coverage) + 1e-9)
            sought = [max(marked, key=lambda m: sum(map(len, words[slice(*m)])))] if marked else [
                (i, i + 1) for i in sorted(range(len(words)), key=lambda i: -len(words[i]))[:lost + 1]]
            for a, b in sought:
                phrase = words[a:b]
                k = max(range(b - a), key=lambda k: len(phrase[k]))
                self.hooks[phrase[k]].append((t, a, k, phrase))

    def scan(self, text: bytes) -> list[tuple[str, int, int, float]]:
        """License, first word, end (exclusive) and coverage of each notice, in text order."""
        lowered = text.lower()
        if not any(hook in lowered for hook in self.hooks):
            return []
        words = _bare(text)
        starts = {(t, p - k - a) for p, w in enumerate(words) if w in self.hooks
                  for t, a, k, phrase in self.hooks[w]
                  if p >= k and words[p - k:p - k + len(phrase)] == phrase}
        present = set(words)
        shared = {t: sum(w in present for w in self.templates[t][1]) for t in {t for t, _ in starts}}
        found = []
        for t, start in starts:
            name, template, marked = self.templates[t]
            if shared[t] < self.least * len(template):
                continue
            slack = len(template) // 4 + 1
            first = max(0, start - slack)
            pairs = patience_alignment(template, words[first:start + len(template) + slack])
            at = dict(pairs)
            named = all(a in at and all(at.get(i) == at[a] + i - a for i in range(a, b))
                        for a, b in marked)
            if named and len(pairs) >= self.least * len(template):
                found.append((len(pairs), name, first + pairs[0][1], first + pairs[-1][1] + 1,
                              len(pairs) / len(template)))
        kept: list[tuple[str, int, int, float]] = []
        for _, name, a, b, coverage in sorted(found, key=lambda f: (-f[0], -f[4], f[2], f[3], f[1])):
            if all(b <= other[1] or a >= other[2] for other in kept):
                kept.append((name, a, b, coverage))
        return sorted(kept, key=lambda k: k[1])


def scan_notices(documents: DataFrame, notices: dict[str, list[str]] | None = None,
                 least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """License notices in each whole text: ``doc_id``, ``n_notices`` and ``notices``.

    ``notices`` has templates by license; phrases in braces must occur word for word. Of overlapping
    notices the one with more words in common stands. ``start`` and ``end`` count
    words between white space. Null and empty texts have no notices. Every input row gives a row;
    extra columns are not read.
    """
    notices = NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices, least_coverage)
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("coverage", pa.float64())]))
        for batch in batches:
            found = [[dict(zip(("license", "start", "end", "coverage"), n))
                      for n in scanner.scan(text)] for text in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int32()),
                 pa.array(found, kind)], names=["doc_id", "n_notices", "notices"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, _SCHEMA)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every document of the folder."""
    return scan_notices(read_table(spark, sf_dir, "documents"))
