"""Finding licence notices in texts by compression.

A notice costs few bytes once its template is known.  Each block of text that may
hold one is compressed with every template as zstandard dictionary.  In the order
of the bytes they save, templates are compared with the block word by word; the
first that fits settles which licence and version is meant, and where the notice
starts and ends.  It is taken out, and what is left is ranked again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package


def _gnu(kind: str, *versions: str) -> tuple[str, ...]:
    """Notice, file headers and title of a GNU licence; ``versions`` are the ways to write its one version."""
    name = f"GNU {kind}General Public License"
    terms = f"you can redistribute it and/or modify it under the terms of the {name}"
    return tuple(
        wording
        for v in versions
        for wording in (
            f"This work is licensed under the {name}, version {v}.",
            f"{terms}, version {v}",
            f"{terms} as published by the Free Software Foundation, either version {v}",
            f"under the terms of the {name} as published by the Free Software Foundation, version {v}",
            f"{name} version {v}",
            f"{name} v{v}",
        )
    )


def _creative_commons(code: str, terms: str) -> tuple[str, ...]:
    """Notices and title of a Creative Commons licence, version 4.0."""
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
        f"Creative Commons {terms} 4.0 International",
        f"{terms} 4.0 International",
    )


#: Licence -> usual wordings of its notice, its official file header and its title.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "The MIT License",
        "MIT License Copyright",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "The BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "GPL-2.0": _gnu("", "2", "2.0"),
    "GPL-3.0": _gnu("", "3", "3.0"),
    "LGPL-2.0": _gnu("Library ", "2", "2.0") + _gnu("Lesser ", "2", "2.0"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3", "3.0"),
    "AGPL-3.0": _gnu("Affero ", "3", "3.0"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "CC0-1.0": ("Released under CC0 1.0.", "CC0 1.0 Universal"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "reserved": ("All rights reserved.",),
}
#: Words that tell one licence from another.
NAMES = frozenset("affero apache attribution lesser library mozilla".split())
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Share of a template's words a notice may lack.
MISSING = 0.15


def _telling(word: str) -> bool:
    """Whether a notice without this word of the template may be another one."""
    return len(word) < 4 or word in NAMES or any(c.isdigit() for c in word) or "-" in word


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[str]
    #: Words that no notice of this wording lacks.
    needed: frozenset[str]
    packer: zstandard.ZstdCompressor


class LicenseFinder:
    """The templates, ready to compress and to compare."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = []
        for name, wordings in templates.items():
            for wording in wordings:
                # Raw dictionaries need eight bytes at least.
                known = zstandard.ZstdCompressionDict(wording.lower().encode().rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=3)
                packer = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
                words = [w.lower() for w in _WORD.findall(wording)]
                needed = frozenset(w for w in words if _telling(w) or MISSING * len(words) < 1) | {words[0]}
                self.templates.append(_Template(name, words, needed, packer))
        self.reach = max(len(t.words) for t in self.templates) + 3
        self.rarest_first = [sorted(t.needed, key=len, reverse=True) for t in self.templates]

    def find(self, text: str) -> list[tuple[int, int, str, float, str]]:
        """Start, end, licence, saved share of bytes and differing words of each notice."""
        lower = text.lower()
        likely = [t for t, needed in zip(self.templates, self.rarest_first) if all(w in lower for w in needed)]
        if not likely:
            return []
        words = [(m.start(), m.end(), m.group().lower()) for m in _WORD.finditer(text)]
        found = []
        blocks = self._blocks(words, likely)
        while blocks:
            first, last = blocks.pop()
            notice = self._notice(text, words, first, last)
            if notice:
                start, end, license, missing, packer = notice
                span = text[words[start][0] : words[end - 1][1]]
                packed = span.lower().encode()
                saved = 1 - len(packer.compress(packed)) / len(self.plain.compress(packed))
                found.append((words[start][0], words[end - 1][1], license, saved, missing))
                # What stands before and after it may hold further notices.
                blocks += [(a, b) for a, b in ((first, start), (end, last)) if a < b]
        return sorted(found)

    def _blocks(self, words: list[tuple[int, int, str]], likely: list[_Template]) -> list[tuple[int, int]]:
        """Runs of words that may hold notices: all around the rarest word that one of the ``likely`` templates needs."""
        places = defaultdict(list)
        for i, (_, _, word) in enumerate(words):
            places[word].append(i)
        centres = {i for t in likely for i in min((places[w] for w in t.needed), key=len)}
        blocks: list[tuple[int, int]] = []
        for i in sorted(centres):
            first, last = max(0, i - self.reach), min(len(words), i + self.reach)
            if blocks and first <= blocks[-1][1]:
                first = blocks.pop()[0]
            blocks.append((first, last))
        return blocks

    def ranked(self, block: str) -> list[_Template]:
        """The templates in the order of how many bytes they save as the block's dictionary, the longest first where they save the same."""
        packed = block.lower().encode()
        return sorted(self.templates, key=lambda t: (len(t.packer.compress(packed)), -len(t.words)))

    def _notice(self, text: str, words: list[tuple[int, int, str]], first: int, last: int) -> tuple | None:
        """First and end word, licence, missing words and packer of the notice whose template saves most, if any is confirmed."""
        here = [w for _, _, w in words[first:last]]
        known = set(here)
        for t in self.ranked(text[words[first][0] : words[last - 1][1]]):
            if t.needed <= known:
                places = self._places(t.words, here)
                if places:
                    start, end, missing = min(places, key=lambda place: len(place[2]))
                    return first + start, first + end, t.license, " ".join(missing), t.packer
        return None

    @staticmethod
    def _places(wanted: list[str], words: list[str]) -> list[tuple[int, int, list[str]]]:
        """Where ``words`` have the wanted ones in order, with the few they lack; names and versions may not differ."""
        places = []
        known = set(wanted)
        for at in [i for i, word in enumerate(words) if word == wanted[0]]:
            near = words[at : at + len(wanted) + 3]
            if len(known.difference(near)) > MISSING * len(wanted):
                continue
            blocks = SequenceMatcher(None, wanted, near, autojunk=False).get_matching_blocks()
            matched = {k for block in blocks for k in range(block.a, block.a + block.size)}
            missing = [w for k, w in enumerate(wanted) if k not in matched]
            if len(missing) <= MISSING * len(wanted) and not any(map(_telling, missing)):
                places.append((at, at + max(block.b + block.size for block in blocks if block.size), missing))
        return places


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row for each licence notice in a text: ``doc_id``, ``start``, ``end``, ``license``, ``saved``, ``missing``.

    ``start`` and ``end`` are code points; ``saved`` is the share of the
    notice's bytes that its template saves, ``missing`` the words of the template that the notice lacks.
    Texts without a notice, null ones too, have no row; repeated rows have theirs
    repeated.
    """
    ship_package(docs.sparkSession)
    templates = templates or TEMPLATES

    def scan(batches):
        finder = LicenseFinder(templates)
        for batch in batches:
            rows = [(i, *notice) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for notice in finder.find(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "end", "license", "saved", "missing"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("text is not null").mapInArrow(
        scan, "doc_id long, start long, end long, license string, saved double, missing string"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(spark.read.parquet(f"{source}/documents.parquet"))
