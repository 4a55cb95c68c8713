"""Licence statements in documents, recognised by how well a template helps to compress them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_TAG = "SPDX-License-Identifier: "

#: Usual wordings of common licence statements, by SPDX identifier where there is one.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", _TAG + "MIT"],
    "MIT-0": [_TAG + "MIT-0"],
    "MIT-text": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _TAG + "Apache-2.0"],
    **{f"{short}-{n}.0": [
        f"This work is licensed under the GNU {name} Public License, version {n}.",
        f"Licensed under the GNU {name} Public License, version {n}.", f"Licensed under the GNU {short} version {n}.", f"Licensed under the {short}v{n}.",
        f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {n} of the License",
        _TAG + f"{short}-{n}.0"] for short, name in _GNU.items() for n in ((2, 3) if short == "GPL" else (3,))},
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0.", _TAG + "MPL-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
            "Licensed under the BSD License.", _TAG + "BSD-2-Clause", _TAG + "BSD-3-Clause"],
    **{f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0.", f"Licensed under a Creative Commons {name} 4.0 International License.", _TAG + f"CC-{short}-4.0"]
       for short, name in _CC.items()},
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "Licensed under CC0 1.0.", _TAG + "CC0-1.0"],
    "all-rights-reserved": ["All rights reserved."],
}
#: Words that may be missing from a statement, or be added, without a change of what it says.
FILLERS = frozenset("a code distributed form is international licence licenced license licensed of released source software terms the this v version work".split())
#: Words that tell licences apart: one more or less is another licence.
TELLING = frozenset("affero apache bsd cc cc0 gpl lesser lgpl agpl mit mozilla mpl nc nd noderivatives noncommercial sa sharealike".split())
#: A text without any of these words holds no statement.
CUES = frozenset(("license", "licensed", "licence", "licenced", "permission", "reserved", "redistribution", "domain"))

_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_ANY_CUE = r"(?i)\b(?:" + "|".join(sorted(CUES)) + r")\b"


def _plain(word: str) -> str:
    """A word in lower case, a version without its "v" and a last ".0"."""
    return re.sub(r"^v?(\d+)(?:\.0)?$", r"\1", word.lower())


class Scanner:
    """Finds statements by conditional compression with each template as a raw dictionary."""

    def __init__(self, templates: dict[str, str | list[str]]):
        wordings = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.words = {(name, n): [_plain(w) for w in _WORD.findall(text)] for n, (name, text) in enumerate(wordings)}
        self.plain = zstandard.ZstdCompressor(level=19)
        self.with_template = {}
        for name, words in self.words.items():
            raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.with_template[name] = zstandard.ZstdCompressor(level=19, dict_data=raw)
        #: Words without which a block cannot hold the wording.
        self.needed = {key: {w for w in words if w in TELLING or w[0].isdigit()} for key, words in self.words.items()}
        self.known: dict[tuple[str, ...], tuple | None] = {}

    def statement(self, block: list[str]) -> tuple[str, int, int, int, str] | None:
        """(template, bytes saved, first and last word, wording differences) of a block's statement.

        Templates are tried in the order in which they shrink the block. The first whose wording
        fits decides: the words and numbers that tell licences apart are the same, and of the others,
        fillers aside, few are missing or added.
        """
        key = tuple(block)
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            text = " ".join(block).encode()
            alone = len(self.plain.compress(text))
            saved = {name: alone - len(c.compress(text)) for name, c in self.with_template.items() if self.needed[name].issubset(block)}
            ranked = sorted((name for name in saved if saved[name] > 0), key=lambda name: (-saved[name], -len(self.words[name]), name))
            self.known[key] = next((found for name in ranked if (found := self._wording(name, saved[name], block))), None)
        return self.known[key]

    def _wording(self, key: tuple[str, int], saved: int, block: list[str]) -> tuple[str, int, int, int, str] | None:
        template = self.words[key]
        spare = max(2, len(template) // 10)
        core = SequenceMatcher(None, template, block, autojunk=False).find_longest_match()
        begin = max(0, core.b - core.a - spare - 4)
        near = block[begin:core.b + len(template) - core.a + spare + 4]
        same = [m for m in SequenceMatcher(None, template, near, autojunk=False).get_matching_blocks() if m.size]
        # Fillers apart from the rest, and what stands before the first and behind the last word in common, belong to the document.
        while len(same) > 1 and same[1].b > same[0].b + same[0].size and FILLERS.issuperset(near[same[0].b:same[0].b + same[0].size]):
            del same[0]
        while len(same) > 1 and same[-1].b > same[-2].b + same[-2].size and FILLERS.issuperset(near[same[-1].b:same[-1].b + same[-1].size]):
            del same[-1]
        if not same:
            return None
        first, last = same[0].b, same[-1].b + same[-1].size
        changes = [(template[:same[0].a], []), *((template[m.a + m.size:n.a], near[m.b + m.size:n.b]) for m, n in zip(same, same[1:])),
                   (template[same[-1].a + same[-1].size:], [])]
        changes = [(gone, new) for gone, new in changes if gone or new]
        missing, extra = [w for gone, _ in changes for w in gone], [w for _, new in changes for w in new]
        number = re.compile(r"\d").search
        if (10 * len([w for w in missing if w not in FILLERS]) > len(template) or len([w for w in extra if w not in FILLERS]) > spare or not TELLING.isdisjoint(missing + extra)
                or any(map(number, missing)) or any(map(number, extra)) and not any(map(number, template))):
            return None
        return key[0], saved, begin + first, begin + last, "; ".join(f"{' '.join(gone) or '-'} > {' '.join(new) or '-'}" for gone, new in changes)

    def scan(self, text: str) -> Iterator[tuple[int, int, str, int, str]]:
        """(start, end, template, bytes saved, differences) of each statement, in order."""
        words = list(_WORD.finditer(text))
        lowered = [_plain(w[0]) for w in words]
        longest = max(map(len, self.words.values()))
        past = 0
        for cue in (i for i, w in enumerate(lowered) if w in CUES):
            if cue < past:
                continue
            for reach in (12, longest + 4):  # statements are short; the full terms are not
                if found := self._statements(lowered, max(past, cue - reach), min(len(words), cue + reach)):
                    for name, saved, first, last, changes in found:
                        yield words[first].start(), words[last - 1].end(), name, saved, changes
                    past = found[-1][3]
                    break

    def _statements(self, words: list[str], begin: int, end: int) -> list[tuple[str, int, int, int, str]]:
        """The statement of a block, after those in the part of the block before it."""
        if CUES.isdisjoint(words[begin:end]) or not (found := self.statement(words[begin:end])):
            return []
        name, saved, first, last, changes = found
        return [*self._statements(words, begin, begin + first), (name, saved, begin + first, begin + last, changes)]


def licence_statements(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       templates: dict[str, str | list[str]] | None = None) -> DataFrame:
    """Every licence statement in the documents.

    One row per statement: ``id_col``, ``licence``, ``start`` and ``end`` (characters, end
    exclusive), ``bytes_saved`` (how much the template shrinks the block around it) and
    ``differences`` (wording that departs from the template, empty if none).

    Blocks around words such as "licensed" are compressed once alone and once with each template as
    dictionary; the largest saving whose wording then fits wins. Case, punctuation and marks between
    words do not matter. Documents without a statement, null or empty texts give no row. Repeated
    rows give repeated results.
    """
    used = templates or TEMPLATES

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(used)
        for batch in batches:
            found = [(row, *hit) for row, text in enumerate(batch.column("text").to_pylist()) for hit in scanner.scan(text)]
            row, start, end, name, saved, changes = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(saved, pa.int64()), pa.array(changes, pa.string())],
                names=["id", "licence", "start", "end", "bytes_saved", "differences"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(_ANY_CUE))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, licence string, start long, end long, bytes_saved long, differences string").withColumnRenamed("id", id_col)
