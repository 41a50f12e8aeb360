"""Licences in texts, by likeness to their full texts, file headers and notices.

Texts and templates are words of letters and digits.  Every passage that is as
long as a template is compared with it by the Dice coefficient of their word
pairs, each counted as often as it occurs.  A passage like a template must hold
some of its least usual pairs, so only texts that do are compared with it.
Where passages overlap, the one that agrees best with its template counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import Words, slices, text_bytes

#: How notices call licences; # stands for the version, with or without the word.
NAMES = {
    "AGPL-3.0": ("gnu affero general public license #", "gnu agpl #", "agpl #", "agplv#", "affero general public license #"),
    "Apache-2.0": ("apache license #", "apache software license #", "apache # license"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"),
    "BSL-1.0": ("boost software license #",),
    "CC0-1.0": ("cc0 #", "creative commons zero #", "creative commons cc0 #"),
    "EPL-1.0": ("eclipse public license #",),
    "EPL-2.0": ("eclipse public license #",),
    "GFDL-1.2": ("gnu free documentation license #",),
    "GFDL-1.3": ("gnu free documentation license #",),
    "ISC": ("isc license",),
    "MIT": ("mit license", "mit open source license", "expat license"),
    "MPL-1.1": ("mozilla public license #", "mpl #"),
    "MPL-2.0": ("mozilla public license #", "mpl #"),
    "Unlicense": ("the unlicense",),
} | {f"GPL-{v}": ("gnu general public license #", "gnu general public license gpl #", "gnu gpl #", "gpl #", "gplv#", "gnu gplv#") for v in ("1.0", "2.0", "3.0")} | {
    f"LGPL-{v}": ("gnu lesser general public license #", "gnu library general public license #", "gnu lesser general public license lgpl #", "gnu lgpl #", "lgpl #", "lgplv#")
    for v in ("2.0", "2.1", "3.0")}
#: Creative Commons licences by short name; their versions share the wording.
COMMONS = {
    "by": ("attribution",),
    "by sa": ("attribution sharealike", "attribution share alike"),
    "by nd": ("attribution noderivatives", "attribution noderivs", "attribution no derivatives"),
    "by nc": ("attribution noncommercial", "attribution non commercial"),
    "by nc sa": ("attribution noncommercial sharealike", "attribution non commercial share alike"),
    "by nc nd": ("attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution non commercial no derivatives"),
}
#: What stands before a version's number.
VERSION = ("", "version ", "v ", "v")
OPENINGS = ("under", "under the", "under a", "under an", "terms of the", "either of", "either of the")
GNU_HEADER = ("redistribute it and or modify it under the terms of the {} as published by the free software foundation "
              "either version {} of the license or at your option any later version")
GNU = {"GPL": "gnu general public license", "LGPL": "gnu lesser general public license", "AGPL": "gnu affero general public license"}
COMMONS_TERMS = "accept and agree to be bound by the terms and conditions of this creative commons {} 4 0 international public license"
LETTERS = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def templates() -> tuple[tuple[str, str], ...]:
    """(SPDX name, text) of full licence texts, file headers and notices."""
    found = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    names = [(spdx, name, spdx.rpartition("-")[2]) for spdx, own in NAMES.items() for name in own]
    for short, version in product(COMMONS, ("1.0", "2.0", "2.5", "3.0", "4.0")):
        spdx = f"CC-{short.upper().replace(' ', '-')}-{version}"
        names += [(spdx, f"{name} #", version) for name in (f"cc {short}", f"creative commons {short}", *(f"creative commons {long}" for long in COMMONS[short]))]
        found.append((spdx, f"creativecommons org licenses {short} {version}"))
    found += [(f"CC-{short.upper().replace(' ', '-')}-4.0", COMMONS_TERMS.format(name)) for short, own in COMMONS.items() for name in own]
    for spdx, name, version in names:
        # versions that end in .0 are often given without it
        for number in {version, version.removesuffix(".0")} if spdx.startswith(("GPL", "LGPL", "AGPL")) else {version}:
            found += [(spdx, f"{opening} {name.replace('#', word + number)}") for opening in OPENINGS for word in (VERSION if " #" in name else ("",))]
            if name.startswith("gnu") and name.endswith("license #"):
                found.append((spdx, f"under version {number} of the {name.removesuffix(' #')}"))
    for spdx in sorted({spdx for spdx, _ in found}):
        found.append((spdx, f"spdx license identifier {spdx}"))
        if spdx[:-4] in GNU:
            found.append((spdx, GNU_HEADER.format(GNU[spdx[:-4]], spdx[-3:].removesuffix(".0"))))
    return tuple(dict.fromkeys(found))


def plain(texts: pa.Array) -> pa.Array:
    """A large_string column without nulls, with spaces for ASCII characters other than letters and digits."""
    data, offsets = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LETTERS[data]))


def pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pairs of neighbouring words, and each text's first."""
    return Words(plain(texts)).ngrams(2)


class Templates:
    """Templates, found by their least usual word pairs."""

    def __init__(self, notices: tuple[tuple[str, str], ...], threshold: float) -> None:
        self.threshold = threshold
        self.known: list[tuple[str, np.ndarray, np.ndarray, int, np.ndarray]] = []
        #: distinct pairs, and how many of them a text like the template has at least
        self.needs: list[tuple[frozenset[int], int]] = []
        by_pair: dict[int, list[int]] = defaultdict(list)
        texts = pa.array([text for _, text in notices], pa.large_string())
        hashes, first = pairs(texts)
        for (name, _), text, a, b in zip(notices, plain(texts).to_pylist(), first[:-1], first[1:], strict=True):
            own, words = hashes[a:b], text.lower().split()
            keys, at, counts = np.unique(own, return_index=True, return_counts=True)
            # a passage without these pairs has too few of the others; long words are the less usual ones
            least = math.ceil(len(own) * threshold / (2 - threshold) - 1e-9)
            spare = len(own) - least + 1
            for k in sorted(range(len(keys)), key=lambda k: -len(words[at[k]]) - len(words[at[k] + 1])):
                if spare > 0:
                    by_pair[int(keys[k])].append(len(self.known))
                    spare -= counts[k]
            self.needs.append((frozenset(keys.tolist()), least - len(own) + len(keys)))
            self.known.append((name, keys, counts, len(own), own[self.decisive(words)]))
        self.rare = np.array(sorted(by_pair), np.uint64)
        self.of_rare = [by_pair[int(k)] for k in self.rare]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.rare & np.uint64(len(self.maybe) - 1)] = True

    @staticmethod
    def decisive(words: list[str]) -> list[int]:
        """Pairs without which it is another licence: those with its version, and in short templates the kind of GNU licence."""
        if len(words) < 60:
            return [i for i in range(len(words) - 1) if any(c.isdigit() for c in words[i + 1]) or words[i] == "gnu"]
        at = next((i for i in range(len(words) - 1) if words[i] == "version" and words[i + 1].isdigit()), None)
        return [] if at is None else [at, at + 1] if words[at + 2].isdigit() and len(words[at + 2]) == 1 else [at]

    def passages(self, own: np.ndarray, which: int) -> list[tuple[float, float, int, int, str]]:
        """(agreement, Dice, begin, end, name) of the passages like one template."""
        name, keys, counts, length, decisive = self.known[which]
        size = min(length, len(own))
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == own)
        if 2 * len(hit) < self.threshold * (size + length):
            return []

        def held(place: np.ndarray, after: np.ndarray | int) -> np.ndarray:
            """For each begin of a passage after ``after``: how many of the places it holds."""
            low, high = np.maximum(np.maximum(after, place - size) + 1, 0), np.minimum(place, len(own) - size)
            low, high = low[low <= high], high[low <= high]
            return np.cumsum(np.bincount(low, minlength=len(own) + 1) - np.bincount(high + 1, minlength=len(own) + 1))[:len(own) - size + 1]

        # a pair counts unless the passage holds it before as often as the template does
        order = np.argsort(at[hit], kind="stable")
        place, pair = hit[order], at[hit][order]
        before = np.arange(len(place)) - counts[pair]
        common = held(place, np.where((before >= 0) & (pair[before] == pair), place[before], -1))
        alike = 2 * common >= self.threshold * (size + length) - 1e-9
        for p in decisive if alike.any() else ():
            alike &= held(np.flatnonzero(own == p), -1) > 0
        begins = np.flatnonzero(alike)
        runs = np.split(begins, np.flatnonzero(np.diff(begins) > 1) + 1) if len(begins) else []
        best = [int(run[np.argmax(common[run])]) for run in runs]
        return [(2 * common[b] - (size + length) / 2, 2 * common[b] / (size + length), b, b + size, name) for b in best]

    def find(self, texts: pa.Array) -> list[dict[str, float]]:
        """For each text the licences in it, with the largest coefficient."""
        found: list[dict[str, float]] = [{} for _ in texts]
        hashes, first = pairs(texts)
        maybe = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
        at = np.minimum(np.searchsorted(self.rare, hashes[maybe]), len(self.rare) - 1)
        sure = self.rare[at] == hashes[maybe]
        wanted: dict[int, set[int]] = defaultdict(set)
        for text, k in zip((np.searchsorted(first, maybe[sure], "right") - 1).tolist(), at[sure].tolist(), strict=True):
            wanted[text].update(self.of_rare[k])
        for text, some in wanted.items():
            own, taken = hashes[first[text]:first[text + 1]], []
            distinct = set(own.tolist())
            some = [which for which in some if len(self.needs[which][0] & distinct) >= self.needs[which][1]]
            for _, dice, begin, end, name in sorted((p for which in some for p in self.passages(own, which)), reverse=True):
                if all(end <= b or begin >= e for b, e in taken):
                    taken.append((begin, end))
                    found[text][name] = max(float(dice), found[text].get(name, 0.0))
        return found


def with_licences(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """Add ``licences``: name and likeness (Dice, ``threshold`` to 1) of the licences in the whole text, by name.

    ``notices`` are (name, text) to look for instead of ``templates()``.  A
    licence of another version than the template's is not that licence.  Null
    and empty texts have none.
    """
    known = Templates(templates() if notices is None else notices, threshold)

    @F.arrow_udf("array<struct<name: string, dice: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"name": n, "dice": d} for n, d in sorted(own.items())] for _, part in slices(texts) for own in known.find(part)]
        return pa.array(found, pa.list_(pa.struct([("name", pa.string()), ("dice", pa.float64())])))

    return docs.withColumn("licences", scan(text_col))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names."""
    return with_licences(spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "licences")
