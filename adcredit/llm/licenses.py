"""Licence notices found by matching template markup against a text's words.

A template is written as the words of a notice with two kinds of markup:
`[...]` is a region that may be left out (regions nest), and `<n>` stands for up
to n words of any kind, such as a name or a year. It is compiled into an
automaton over word hashes, which accepts a stretch of text only if all
wording outside the marked regions is there, word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adcredit.llm.batches import LETTERS_AND_DIGITS, Words, text_slices, word_hash

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label: wording of a public licence's notice or of its opening clause.
TEMPLATES = {
    "mit-notice": ["released under the [terms of the] mit license", "licensed under the [terms of the] mit license"],
    "mit-text": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files <4> to deal in <3> software without restriction"
    ],
    "apache-2.0": [
        "licensed under the apache license [version] 2 0",
        "released under the apache license [version] 2 0",
    ],
    "cc-by-nc-4.0": [
        "licensed under [a] [the] [creative commons] cc by nc 4 0",
        "licensed under [a] [the] creative commons attribution noncommercial 4 0 [international] [license]",
    ],
    "cc-by-4.0": [
        "licensed under [a] [the] [creative commons] cc by 4 0",
        "licensed under [a] [the] creative commons attribution 4 0 [international] [license]",
    ],
    "gpl-notice": [
        "under the terms of the gnu [lesser] [affero] general public license [as published by the free software foundation]",
        "licensed under the [terms of the] [gnu] general public license",
        "released under the [terms of the] [gnu] general public license",
    ],
    "bsd-text": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ],
}


class TokenAutomaton:
    """Automaton of one template: per state the next state by word hash, and by any word."""

    def __init__(self, template: str):
        steps, skips, opened = [], defaultdict(list), []
        for part in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template.lower()):
            if part == "[":
                opened.append(len(steps))
            elif part == "]":
                skips[opened.pop()].append(len(steps))
            elif part[0] == "<":
                for _ in range(int(part[1:-1])):
                    skips[len(steps)].append(len(steps) + 1)
                    steps.append(None)
            else:
                steps.append(int(word_hash(part)))
        if opened:
            raise ValueError(f"a region is not closed: {template}")
        self.steps, self.skips = steps, skips
        self.start = self.reach({0})
        if None in (first := [steps[s] for s in self.start if s < len(steps)]) or len(steps) in self.start:
            raise ValueError(f"a template must begin with a word: {template}")
        self.first = first

    def reach(self, states: set[int]) -> set[int]:
        """`states` and those reached from them by leaving regions out."""
        todo, found = list(states), set(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return found

    def match(self, words: np.ndarray, at: int, stop: int) -> int:
        """Where the longest accepted stretch from word `at` ends, or -1."""
        states, end, last = self.start, -1, len(self.steps)
        while states:
            if last in states:
                end = at
            if at >= stop:
                break
            word = int(words[at])
            states = self.reach({s + 1 for s in states if s < last and self.steps[s] in (None, word)})
            at += 1
        return end


PLACES = "array<struct<label:string,start:bigint,stop:bigint>>"
RESULT = f"struct<n_words:bigint,phrases:{PLACES},notices:{PLACES}>"
_MATCH = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(_MATCH)), ("notices", pa.list_(_MATCH))])


def scan_licenses(
    text: Column | str, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES
) -> Column:
    """Number of words of each text, places of fixed phrases, and stretches that templates accept.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    compared with A-Z in lower case; places count words from 0. Null and
    empty texts have no words.
    """

    @F.arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        fixed = [([word_hash(w) for w in phrase.split()], label) for phrase, label in phrases.items()]
        automata = defaultdict(list)
        for label, forms in templates.items():
            for automaton in map(TokenAutomaton, forms):
                for word in automaton.first:
                    automata[word].append((label, automaton))
        anchors = np.array(sorted(automata), np.uint64)
        rows = []
        for part in text_slices(column):
            words = Words(part, LETTERS_AND_DIGITS)
            hashes, bounds, row = words.hashes()[0], words.bounds, words.row
            found = [{"n_words": int(n), "phrases": [], "notices": []} for n in words.counts]
            for phrase, label in fixed:
                hits = np.flatnonzero(hashes == phrase[0])
                for k, word in enumerate(phrase):
                    hits = hits[hits + k < bounds[row[hits] + 1]]
                    hits = hits[hashes[hits + k] == word]
                for at in hits:
                    start = int(at - bounds[row[at]])
                    found[row[at]]["phrases"].append({"label": label, "start": start, "stop": start + len(phrase)})
            for at in np.flatnonzero(np.isin(hashes, anchors)):
                first = int(bounds[row[at]])
                for label, automaton in automata[int(hashes[at])]:
                    end = automaton.match(hashes, int(at), int(bounds[row[at] + 1]))
                    if end >= 0:
                        place = {"label": label, "start": int(at) - first, "stop": end - first}
                        found[row[at]]["notices"].append(place)
            rows.extend(found)
        return pa.array(rows, _FOUND)

    return scan(text)
