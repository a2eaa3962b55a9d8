"""Finds license notices in texts by patience alignment with templates.

Words that occur once in both the template and the stretch of text serve as
anchors.  The longest run of anchors in the same order splits both into gaps,
which are aligned in the same way.  The share of the template's words that find
a partner is its coverage.  Only stretches that hold enough of a template's
words to reach the wanted coverage are aligned; that test works on whole blocks
of texts at once and loses no notice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockledger.llm.text_blocks import Words, text_blocks

#: Common notices by SPDX identifier.  Words in square brackets tell the license from others.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the [Apache] License, Version [2.0].",
        "Licensed under the [Apache] License, Version [2.0] (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": (
        "Released under the [MIT] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction"),
    "GPL-3.0": (
        "This work is licensed under the [GNU] General Public License, version [3].",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the [GNU] General Public License as published by the Free Software Foundation, either version "
        "[3] of the License, or (at your option) any later version."),
    "GPL-2.0": (
        "This work is licensed under the [GNU] General Public License, version [2].",
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the [GNU] General Public License as published by the Free Software Foundation; either version "
        "[2] of the License, or (at your option) any later version."),
    "LGPL-2.1": (
        "This work is licensed under the [GNU Lesser] General Public License, version [2.1].",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the [GNU Lesser] General Public License as published by the Free Software Foundation; either version "
        "[2.1] of the License, or (at your option) any later version."),
    "LGPL-3.0": (
        "This work is licensed under the [GNU Lesser] General Public License, version [3].",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the [GNU Lesser] General Public License as published by the Free Software Foundation; either version "
        "[3] of the License, or (at your option) any later version."),
    "AGPL-3.0": (
        "This work is licensed under the [GNU Affero] General Public License, version [3].",
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the [GNU Affero] General Public License as published by the Free Software Foundation; either version "
        "[3] of the License, or (at your option) any later version."),
    "MPL-2.0": (
        "Licensed under the [Mozilla] Public License, Version [2.0].",
        "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/."),
    "ISC": (
        "Released under the [ISC] License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."),
    "CC-BY-4.0": (
        "Licensed under [CC BY 4.0].",
        "This work is licensed under a Creative Commons [Attribution 4.0] International License."),
    "CC-BY-SA-4.0": (
        "Licensed under [CC BY-SA 4.0].",
        "This work is licensed under a Creative Commons [Attribution-ShareAlike 4.0] International "
        "License."),
    "CC-BY-NC-4.0": (
        "Licensed under [CC BY-NC 4.0].",
        "This work is licensed under a Creative Commons [Attribution-NonCommercial 4.0] International "
        "License."),
    "BSD-2-Clause": ("Released under the [BSD 2]-Clause License.",),
    "BSD-3-Clause": (
        "Released under the [BSD 3]-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",),
}

#: Words that make another license of the one they are added to.
_VARIANTS = {b"lesser", b"library", b"affero", b"nc", b"nd", b"sa", b"noncommercial",
             b"noderivatives", b"sharealike"}

# ASCII letters in lower case; punctuation separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b
              for b in range(256))


def _longest_rise(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    pile_at: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(pile_at[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            pile_at.append(i)
        else:
            tops[pile], pile_at[pile] = value, i
    out, i = [], pile_at[-1] if pile_at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of equal words, rising in both lists."""
    pairs, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        ours, theirs = Counter(template[a:b]), Counter(text[c:d])
        place = {word: i for i, word in enumerate(text[c:d], start=c) if theirs[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(template[a:b], start=a)
                   if ours[word] == 1 and word in place]
        rise = [anchors[i] for i in _longest_rise([at for _, at in anchors])]
        if rise:
            pairs += rise
            ends = [(a - 1, c - 1), *rise, (b, d)]
            gaps += [(x[0] + 1, y[0], x[1] + 1, y[1]) for x, y in zip(ends, ends[1:])]
    return sorted(pairs)


def _marked(wording: str) -> set[int]:
    """Numbers of the words in square brackets."""
    out, at = set(), 0
    for i, part in enumerate(re.split(r"[\[\]]", wording)):
        size = len(part.encode().translate(_FOLD).split())
        out |= set(range(at, at + size)) if i % 2 else set()
        at += size
    return out


def _names_license(pairs: list[tuple[int, int]], marked: set[int], text: list[bytes]) -> bool:
    """Whether all marked words are paired, with no other version or variant between them."""
    places = [at for i, at in pairs if i in marked]
    if len(places) < len(marked):
        return False
    between = set(range(places[0], places[-1])) - {at for _, at in pairs} if places else ()
    return not any(text[at].isdigit() or text[at] in _VARIANTS for at in between)


def _scan_batches(batches: Iterator[pa.RecordBatch], notices: dict[str, tuple[str, ...]],
                  coverage: float) -> Iterator[pa.RecordBatch]:
    templates = []
    for name, wordings in notices.items():
        for wording in wordings:
            folded = wording.encode().translate(_FOLD)
            templates.append((name, folded.split(), np.unique(Words([folded]).hashes()),
                              _marked(wording)))
    kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.string())
    for batch, texts in text_blocks(batches):
        doc_ids = batch.column("doc_id").to_pylist()
        words = Words([text.translate(_FOLD) for text in texts])
        hashes, found = words.hashes(), {}
        different, number = np.unique(hashes, return_inverse=True)
        for name, template, known, marked in templates:
            # Look where a stretch as long as the template could hold enough of its words.
            size, needed = len(template), int(np.ceil(coverage * len(template)))
            seen = np.append(0, np.cumsum(np.isin(different, known)[number]))
            reach = np.minimum(np.arange(hashes.size) + 2 * size, hashes.size)
            starts = np.flatnonzero(seen[reach] - seen[:-1] >= needed)
            for word in Words([b" ".join(template[i] for i in marked)]).hashes():
                at = np.flatnonzero(hashes == word)  # a stretch without a marked word is no notice
                starts = starts[np.searchsorted(at, starts) < np.searchsorted(at, reach[starts])]
            for start in starts.tolist():
                row = int(np.searchsorted(words.text_words, start, side="right")) - 1
                best = found.get((row, name), (0, 0, 0))
                if best[0] == 1 and best[2] - best[1] == size:
                    continue  # no stretch can be better
                end = min(start + 2 * size, int(words.text_words[row + 1]))
                stretch = [words.data[a:b].tobytes()
                           for a, b in zip(words.starts[start:end], words.ends[start:end])]
                if stretch[0] not in template:
                    continue
                pairs = align(template, stretch)
                share = len(pairs) / size
                # Of equal shares the tighter stretch is the notice, not stray words before it.
                length = pairs[-1][1] + 1 - pairs[0][1] if pairs else 0
                if (share >= coverage and (share, -length) > (best[0], best[1] - best[2])
                        and _names_license(pairs, marked, stretch)):
                    found[row, name] = share, start + pairs[0][1], start + pairs[-1][1] + 1
        rows = []
        for (row, name), (share, start, end) in sorted(found.items()):
            head = int(words.text_ends[row]) - len(texts[row]) - 1
            a, b = int(words.starts[start]) - head, int(words.ends[end - 1]) - head
            rows.append((doc_ids[row], name, share, start - int(words.text_words[row]),
                         texts[row][a:b].decode(errors="replace")))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                             names=["doc_id", "license", "coverage", "first_word", "notice"])


def find_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None,
                  coverage: float = 0.8) -> DataFrame:
    """License notices in every whole ``text``, one row per document and license.

    ``notices`` maps a name to its wordings, whose words in square brackets must
    all be found.  Returns ``doc_id``, ``license``, the
    best ``coverage`` found, ``first_word`` (its number in the text) and the
    ``notice`` as written.  Case and punctuation don't matter.  Null and empty
    texts hold no notice.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan_batches, notices=notices or NOTICES, coverage=coverage),
        "doc_id long, license string, coverage double, first_word long, notice string")
