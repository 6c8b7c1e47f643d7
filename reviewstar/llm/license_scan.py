"""License notices in texts: fixed phrases, and templates with optional and replaceable regions.

A template is license wording with markup. ``[words]`` may be left out; ``{}`` stands for words of any kind
and number, such as names and years, up to the wording that follows; everything else has to be there word for
word. A replaced region ends where the template begins anew. Each
template is compiled into an automaton over words, and a notice counts only where the automaton
accepts a run of the text's words.

Words are runs of letters, digits and non-ASCII characters after A-Z is lower-cased, so neither
punctuation nor line breaks matter.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Phrases that name a license wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# How files under the GNU General Public License state its version.
GPL_HEADERS = (
    "[redistribute it and or modify it] under the terms of the gnu general public license as published by the "
    "free software foundation [either] version {version} of the license [or at your option any later version]",
    "[redistribute it and or modify it] under the terms of the gnu general public license version {version} [only] "
    "as published by the free software foundation",
)

# What the licenses of the MIT family share.
MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so"
)
MIT_CONDITION = (
    "subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] "
    "shall be included in all copies or substantial portions of the software"
)
MIT_DISCLAIMER = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement in no event shall {} be liable for any claim damages "
    "or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software "
    "or the use or other dealings in the software"
)

# What the licenses of the BSD family share. Their conditions may be numbered.
BSD_GRANT = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the distribution"
)
BSD_ADVERTISING = (
    "[3] all advertising materials mentioning features or use of this software must display the following acknowledgement this "
    "product includes software developed by {}"
)
BSD_NAMES = (
    "[3] [4] neither the name of {} may be used to endorse or promote products derived from this software without specific prior "
    "written permission"
)
BSD_DISCLAIMER = (
    "this software is provided by {} as is and any express or implied warranties including but not limited to the implied warranties "
    "of merchantability and fitness for a particular purpose are disclaimed in no event shall {} be liable for any direct indirect "
    "incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services "
    "loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict "
    "liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage"
)

# Notices by label. Licenses that differ in one condition are told apart by their whole text.
TEMPLATES = {
    "apache-2.0": ("licensed under the apache license [version] 2.0",),
    "bsd-2-clause": (f"{BSD_GRANT} {BSD_DISCLAIMER}",),
    "bsd-3-clause": (f"{BSD_GRANT} {BSD_NAMES} {BSD_DISCLAIMER}",),
    "bsd-4-clause": (f"{BSD_GRANT} {BSD_ADVERTISING} {BSD_NAMES} {BSD_DISCLAIMER}",),
    "cc-by-nc-4.0": ("licensed under [the] [creative commons] cc by nc 4.0 [international] [license]",),
    "cc-by-4.0": ("licensed under [the] [creative commons] cc by 4.0 [international] [license]",),
    "copyright": ("copyright [c] [©] {} all rights reserved",),
    "gpl-3.0": ("licensed under the gnu general public license [version] [v] 3", *(h.format(version=3) for h in GPL_HEADERS)),
    "gpl-2.0": ("licensed under the gnu general public license [version] [v] 2", *(h.format(version=2) for h in GPL_HEADERS)),
    "isc": (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and "
        "{} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in "
        "no event shall {} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting "
        "from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in "
        "connection with the use or performance of this software",
    ),
    "json": (f"{MIT_GRANT} {MIT_CONDITION} the software shall be used for good not evil {MIT_DISCLAIMER}",),
    "mit": ("[released] under the [terms of the] mit license", f"{MIT_GRANT} {MIT_CONDITION} {MIT_DISCLAIMER}"),
    "mit-0": (f"{MIT_GRANT} {MIT_DISCLAIMER}",),
}


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())  # bytes.lower() changes A-Z only


@dataclass(frozen=True)
class Automaton:
    """States are positions in the template, and ``word[s]`` leads to the next one.

    ``skip[s]`` are the states that can be entered from ``s`` without reading a word, and states in ``replaced``
    also read any word that doesn't begin the template.
    """

    label: str
    word: tuple[bytes, ...]
    skip: tuple[frozenset[int], ...]
    replaced: frozenset[int]

    def end_of_match(self, words: Sequence[bytes], at: int) -> int | None:
        """Where the longest accepted run that begins at ``at`` ends, or None."""
        last, states, end, first = len(self.word), self.skip[0], None, words[at]
        while states:
            if last in states:
                end = at
                states -= self.replaced  # the wording after the region is there
            if at == len(words):
                break
            states = frozenset().union(
                *(self.skip[s + 1] for s in states if s < last and self.word[s] == words[at]),
                *(self.skip[s] for s in states & self.replaced if words[at] != first))
            at += 1
        return end


def compile_template(label: str, template: str) -> Automaton:
    """Compile one template; brackets don't nest."""
    word: list[bytes] = []
    jumps: dict[int, set[int]] = {}
    replaced = set()
    for part in re.findall(r"\[[^\]]*\]|\{\}|[^\[\]{}]+", template):
        begin = len(word)
        if part == "{}":
            replaced.add(begin)
        else:
            word += words_of(part)
            if part[0] == "[":
                jumps.setdefault(begin, set()).add(len(word))
    skip: list[frozenset[int]] = [frozenset()] * (len(word) + 1)
    for s in range(len(word), -1, -1):  # jumps only lead forward
        skip[s] = frozenset({s}).union(*(skip[t] for t in jumps.get(s, ()) if t > s))
    return Automaton(label, tuple(word), tuple(skip), frozenset(replaced))


class LicenseMatcher:
    """All phrases and templates, looked up by the words that a match can begin with."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]):
        self.phrases: dict[bytes, list[tuple[list[bytes], str]]] = {}
        for phrase, label in phrases.items():
            self.phrases.setdefault((w := words_of(phrase))[0], []).append((w, label))
        self.automata: dict[bytes, list[Automaton]] = {}
        for label, wordings in templates.items():
            for automaton in (compile_template(label, w) for w in wordings):
                first = {automaton.word[s] for s in automaton.skip[0] if s < len(automaton.word)}
                if automaton.replaced & automaton.skip[0] or len(automaton.word) in automaton.skip[0]:
                    raise ValueError(f"the template of {label} has to begin with wording of its own")
                for word in first:
                    self.automata.setdefault(word, []).append(automaton)

    def scan(self, text: str) -> dict:
        words = words_of(text)
        starts: list[int] = []
        base, labels, covered = set(), set(), set()
        for first in {*self.phrases, *self.automata}:
            at = -1
            for _ in range(words.count(first)):
                at = words.index(first, at + 1)
                for phrase, label in self.phrases.get(first, ()):
                    if words[at : at + len(phrase)] == phrase:
                        starts.append(at)
                        base.add(label)
                        covered.update(range(at, at + len(phrase)))
                for automaton in self.automata.get(first, ()):
                    if (end := automaton.end_of_match(words, at)) is not None:
                        labels.add(automaton.label)
                        covered.update(range(at, end))
        return {
            "n_words": len(words), "n_phrases": len(starts),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "phrase_labels": sorted(base), "labels": sorted(base | labels),
            "score": len(covered) / len(words) if words else 0.0,
        }


FOUND = ("struct<n_words: bigint, n_phrases: bigint, first_word: bigint, last_word: bigint, "
         "phrase_labels: array<string>, labels: array<string>, score: double>")
_FOUND = pa.struct([
    *((name, pa.int64()) for name in ("n_words", "n_phrases", "first_word", "last_word")),
    ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
])


def license_notices(text: Column | str, phrases: Mapping[str, str] = PHRASES,
                    templates: Mapping[str, Sequence[str]] = TEMPLATES) -> Column:
    """What ``scan_licenses`` returns for a text, as one struct column."""
    matcher = LicenseMatcher(phrases, templates)

    @F.arrow_udf(FOUND)
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([matcher.scan(t.as_py() or "") for t in texts], _FOUND)

    return notices(text)


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **patterns) -> DataFrame:
    """One row per document: its id, word count, places of fixed phrases, labels and score.

    ``n_phrases`` counts all places, ``first_word`` and ``last_word`` are the smallest and largest of
    them (null if none). ``phrase_labels`` come from phrases alone, ``labels`` from templates too.
    ``score`` is the share of the text's words that are license wording. A null or empty text has
    no words, no labels and a score of 0. Repeated rows stay; other columns are left out.
    """
    found = documents.select(documents[id_col], license_notices(documents[text_col], **patterns).alias("found"))
    return found.select(id_col, "found.*")
