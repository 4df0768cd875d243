"""Licences named or quoted in documents.

A suffix automaton over the words of several notices reads each text once and
tells, at every word, the longest stretch ending there that some notice contains.
Whole licences have one automaton and their opening sentences another, since a
longer stretch of a whole licence would hide the opening inside it. Long
stretches of one notice that follow each other are chained into a span; a notice
that is mostly covered labels the document.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from telcomart.llm.licence_texts import WHOLE_TEXTS
from telcomart.llm.text import byte_groups, words

#: Phrases that name a licence outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences that already grant a licence, and short notices, by label.
OPENINGS = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software"""),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted"""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by", "licensed under CC BY 4.0"),
]
NOTICES = (OPENINGS, WHOLE_TEXTS)

MIN_MATCH = 4
MAX_GAP = 8
MIN_COVERED = 0.8

_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))),
    ]
)
_SCHEMA = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: string,"
    " labels: string, score: double, spans: array<struct<label: string, first: bigint, end: bigint>>>"
)


@dataclass
class SuffixAutomaton:
    """All stretches of several word sequences, one state per set of places."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    places: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def add(self, sequence: int, tokens: list[int]) -> None:
        last = 0
        for end, token in enumerate(tokens, 1):
            last = self._extend(last, token)
            state = last
            while state > 0:  # every suffix of what ends here also ends here
                self.places[state].add((sequence, end))
                state = self.link[state]

    def _state(self, step: dict[int, int], length: int, link: int, places: set) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.places.append(places)
        return len(self.step) - 1

    def _split(self, parent: int, token: int) -> int:
        """The state of exactly ``parent`` plus ``token``."""
        target = self.step[parent][token]
        if self.length[target] == self.length[parent] + 1:
            return target
        twin = self._state(
            dict(self.step[target]), self.length[parent] + 1, self.link[target], set(self.places[target])
        )
        self.link[target] = twin
        while parent >= 0 and self.step[parent].get(token) == target:
            self.step[parent][token] = twin
            parent = self.link[parent]
        return twin

    def _extend(self, last: int, token: int) -> int:
        if token in self.step[last]:
            return self._split(last, token)
        new, parent = self._state({}, self.length[last] + 1, 0, set()), last
        while parent >= 0 and token not in self.step[parent]:
            self.step[parent][token] = new
            parent = self.link[parent]
        if parent >= 0:
            self.link[new] = self._split(parent, token)
        return new

    def maximal_matches(self, tokens: list[int]) -> list[tuple[int, int, int]]:
        """(end, length, state) of matches that the next token does not extend."""
        found, state, length = [], 0, 0
        for i, token in enumerate(tokens):
            before = (i, length, state)
            while state and token not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.step[state].get(token, 0)
            length = length + 1 if state else 0
            if before[1] and length != before[1] + 1:
                found.append(before)
        return [*found, (len(tokens), length, state)] if length else found


class LicenceScanner:
    def __init__(self, notices=NOTICES, phrases=PHRASES):
        """``notices`` are groups of (label, text), each with an automaton."""
        tokens = [[words(text.encode()) for _, text in group] for group in notices]
        named = [(words(p.encode()), label) for p, label in phrases.items()]
        known = sorted({w for t in [*chain(*tokens), *(n for n, _ in named)] for w in t})
        self.number = {w: i for i, w in enumerate(known, 1)}
        self.phrases = [([self.number[w] for w in p], label) for p, label in named]
        self.labels = [label for label, _ in chain(*notices)]
        self.lengths = [len(t) for t in chain(*tokens)]
        self.automata, numbers = [], count()
        for group in tokens:
            self.automata.append(SuffixAutomaton())
            for t in group:
                self.automata[-1].add(next(numbers), [self.number[w] for w in t])

    def _matches(self, automaton: SuffixAutomaton, ids: np.ndarray) -> list[tuple[int, int, int]]:
        """Long matches; only runs of words that licences use can hold any."""
        edges = np.flatnonzero(np.diff(np.r_[False, ids > 0, False]))
        found = []
        for first, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= MIN_MATCH].tolist():
            matches = automaton.maximal_matches(ids[first:end].tolist())
            found += [(first + e, n, s) for e, n, s in matches if n >= MIN_MATCH]
        return found

    def _spans(self, automaton: SuffixAutomaton, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Chains (notice, first word, end, words covered) in text order."""
        closed, current = [], {}
        for end, n, state in matches:
            nearest: dict[int, int] = {}
            for notice, at in sorted(automaton.places[state]):
                reached = current[notice][3] if notice in current else 0
                if notice not in nearest or nearest[notice] - n < reached <= at - n:
                    nearest[notice] = at
            for notice, at in nearest.items():
                run = current.get(notice)
                if run and end - n - run[1] <= MAX_GAP and at > run[3]:
                    # A match may start inside what the run covers already.
                    fresh = min(n, at - run[3], end - run[1])
                    current[notice] = (run[0], end, run[2] + fresh, at)
                else:
                    if run:
                        closed.append((notice, *run[:3]))
                    current[notice] = (end - n, end, n, at)
        return closed + [(notice, *run[:3]) for notice, run in current.items()]

    def scan(self, text: bytes) -> dict:
        found = words(text)
        ids = np.fromiter(map(self.number.get, found, repeat(0)), np.int32, len(found))
        starts, base = [], set()
        for phrase, label in self.phrases:
            here = np.ones(max(0, len(ids) - len(phrase) + 1), bool)
            for k, number in enumerate(phrase):
                here &= ids[k : k + len(here)] == number
            if here.any():
                starts.append(np.flatnonzero(here))
                base.add(label)
        places = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        spans = [
            (self.labels[k], first, end, covered / self.lengths[k])
            for automaton in self.automata
            for k, first, end, covered in self._spans(automaton, self._matches(automaton, ids))
            if covered >= MIN_COVERED * self.lengths[k]
        ]
        return {
            "n_words": len(found),
            "n_base": len(places),
            "first_word": int(places.min()) if len(places) else None,
            "last_word": int(places.max()) if len(places) else None,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {s[0] for s in spans})),
            "score": min(1.0, max([s[3] for s in spans] + [0.5 * bool(base)])),
            "spans": [{"label": s[0], "first": s[1], "end": s[2]} for s in sorted(set(spans), key=lambda s: s[1:3])],
        }


def licence_column(text: str = "text", notices=NOTICES) -> Column:
    """Licence findings of each text as a struct; a null text is empty.

    ``score`` is the largest covered share of a notice, and 0.5 where a
    licence is only named.
    """
    scanner: list[LicenceScanner] = []

    def scan(column: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(LicenceScanner(notices))
        return pa.array([scanner[0].scan(t) for group in byte_groups(column) for t in group], _RESULT)

    return F.arrow_udf(scan, _SCHEMA)(text)
