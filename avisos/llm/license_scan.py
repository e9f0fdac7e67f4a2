"""License notices in documents, found by conditional compression.

A text that repeats a template compresses far better when the compressor knows
the template. Each block of text around a licensing word is compressed with every
template whose words it holds as a zstandard dictionary. Templates are tried in the order of the size
they save, and the first whose wording the block has, up to few exact word
differences, names the license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

GNU_LICENSES = [("AGPL", "Affero General", "3"), ("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"),
                ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike"}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _gnu_names(short: str, kind: str, version: str) -> tuple[str, list[str]]:
    """The identifier of a GNU license, and its names, title, headers and SPDX tags."""
    name, title = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {kind} Public License"
    published = f"{title} as published by the Free Software Foundation"
    return name, [f"{title} version {version}", f"{title} v{version}", f"{published}, version {version}",
                  f"{published}, either version {version} of the License",
                  *[f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later")]]


def _creative_commons_names(code: str, title: str, version: str) -> tuple[str, list[str]]:
    """The identifier of a Creative Commons license, and its names; the title goes without the country."""
    titles = {title, title.replace("NoDerivatives", "NoDerivs"), title.replace("ShareAlike", "Share Alike")}
    return f"CC-{code}-{version}", [f"licensed under CC {code} {version}", f"SPDX-License-Identifier: CC-{code}-{version}",
                                    *[f"Creative Commons {x} {version}" for x in sorted(titles)],
                                    *[f"Creative Commons {x} License {version}" for x in sorted(titles)]]


# Names under which licenses are cited in notices, by SPDX identifier.
CITED_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache License Version 2.0, January 2004",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC0-1.0": ["licensed under CC0 1.0", "the Creative Commons CC0 1.0 Universal License", "SPDX-License-Identifier: CC0-1.0"],
    "ISC": ["the ISC License", "SPDX-License-Identifier: ISC"],
    "MIT": ["the MIT License", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    **dict(_gnu_names(*x) for x in GNU_LICENSES),
    **dict(_creative_commons_names(code, title, version) for code, title in CREATIVE_COMMONS.items() for version in CREATIVE_COMMONS_VERSIONS),
}
# Opening grants of licenses that are often copied without their name.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
           "is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:",
}
CUE = r"(?i)\b(?:licen[sc]|creative\s+commons\b|permission\s+(?:is|to)\b|redistribution\s+and\s+use\b)"  # every template has one
MAX_DIFFERENCE = 0.1  # differing words, as a share of the template's
LEAD_CHARS = 80  # a name may begin so far before its cue
TELLING = re.compile(r"v?\d.*|affero|lesser|library")  # words that tell licenses apart are never among the differing ones


def templates() -> list[tuple[str, str]]:
    """(license, text) of every template."""
    return [(name, text) for name, texts in CITED_NAMES.items() for text in texts] + list(GRANTS.items())


@cache
def _compressors() -> list[tuple[str, list[str], int, zstandard.ZstdCompressor]]:
    dictionary = lambda text: zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return [(name, wording(text), len(text), zstandard.ZstdCompressor(level=3, dict_data=dictionary(text))) for name, text in templates()]


WORD = r"\w+(?:[.-]\w+)*"


def wording(text: str) -> list[str]:
    """Lower-case words and numbers; punctuation around them doesn't count."""
    return re.findall(WORD, text.lower())


def differences(template: list[str], block: list[str]) -> tuple[int, int, int]:
    """Words to change, drop or insert so that ``block`` holds the template, and
    the first word of it in the block and the one after it."""
    same = [x for x in SequenceMatcher(None, template, block, autojunk=False).get_matching_blocks() if x.size]
    if not same:
        return len(template), 0, 0
    end = same[-1].b + same[-1].size
    return max(len(template), end - same[0].b) - sum(x.size for x in same), same[0].b, end


def _telling(words: list[str]) -> list[str]:
    return [x for x in words if TELLING.fullmatch(x)]


def scan_text(text: str) -> Iterator[tuple[str, int, float, int]]:
    """(license, first character of its wording, share of the size saved, differing words) of each notice."""
    done = 0
    plain = zstandard.ZstdCompressor(level=3)
    longest = max(size for _, _, size, _ in _compressors())
    for cue in re.finditer(CUE, text):
        if cue.start() < done:
            continue
        start = max(done, cue.start() - LEAD_CHARS)
        block = text[start:start + longest + 2 * LEAD_CHARS]
        held = set(wording(block))
        saved = []
        for name, words, size, compressor in _compressors():
            if sum(x not in held for x in words) > MAX_DIFFERENCE * len(words):
                continue  # more words differ than may
            part = block[:size + 2 * LEAD_CHARS]
            small = part.lower().encode()  # titles are often in capitals
            alone = len(plain.compress(small))
            saved.append((alone - len(compressor.compress(small)), alone, name, words, part))
        for gain, alone, name, words, part in sorted(saved, key=lambda x: (-x[0], x[2])):
            found = wording(part)
            wrong, first, end = differences(words, found)
            if gain > 0 and wrong <= MAX_DIFFERENCE * len(words) and _telling(words) in ([], _telling(found[first:end])):
                spans = [x.span() for x in re.finditer(WORD, part)]
                if start + spans[first][0] <= cue.start():  # else it is a later notice
                    yield name, start + spans[first][0], gain / alone, wrong
                    done = start + spans[end - 1][1]
                    break


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, license, at (character), saved and differences for each license
    notice in each row of ``docs`` (doc_id, text), in whole texts of any length.

    Texts without a notice, null texts and empty ones give no row; repeated
    documents each give theirs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *notice) for row, text in enumerate(batch.column("text")) for notice in scan_text(text.as_py())]
            row, name, at, saved, wrong = map(list, zip(*found)) if found else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(at, pa.int64()),
                 pa.array(saved, pa.float64()), pa.array(wrong, pa.int64())], ["doc_id", "license", "at", "saved", "differences"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("text").rlike(CUE))
            .mapInArrow(run, "doc_id long, license string, at long, saved double, differences long"))
