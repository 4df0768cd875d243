"""Benchmark windows and licences against plain Python searches."""

from collections import defaultdict

import pytest

from telcomart.llm import contamination, licences
from tests.llm.texts import documents, prose, words

ITEM = prose(7, 40)
ITEMS = [(1, ITEM), (2, " ".join(ITEM.split()[10:30])), (3, "three little words"), (4, None), (5, "..."), (6, "word"), (None, prose(8, 15))]
TEXTS = [
    None,
    "",
    "--",
    f"{prose(9, 100)} {ITEM.upper()} {prose(10, 60)} {ITEM}",
    " ".join(ITEM.split()[:12]),
    " ".join(ITEM.split()[5:18]),
    f"{prose(11, 500)} Three; little words",
    "word",
    prose(8, 15) + " " + prose(12, 400),
    ITEM[: len(ITEM) // 2],
    ITEM[len(ITEM) // 2 :],
]


def expected():
    windows = defaultdict(set)
    for i, t in ITEMS:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add("" if i is None else str(i))
    out = {}
    for d, text in enumerate(TEXTS):
        w, hit, items = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= holders
        out[d] = (len(w), len(hit), len(items), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_overlaps_equal_plain_search(spark, block_bytes):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination.overlaps(documents(spark, TEXTS), benchmark, block_bytes=block_bytes)
    columns = contamination.contamination_columns()
    rows = found.select("doc_id", *(columns[c] for c in ("n_words", "n_hit", "n_items", "contaminated"))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected()
    kept = contamination.remove_contaminated(documents(spark, TEXTS), benchmark)
    assert {r.doc_id for r in kept.collect()} == {d for d, e in expected().items() if not e[3]}
    none = contamination.overlaps(documents(spark, TEXTS), benchmark.limit(0))
    assert none.select(columns["n_hit"]).distinct().collect() == [(0,)]


def test_licences(spark):
    notice = dict(licences.OPENINGS)["bsd"]
    texts = [
        None,
        "",
        "Released under the MIT License. MIT license!",
        f"{prose(1, 30)}\n{notice.upper()}:\n{prose(2, 30)}",
        "Licensed under CC BY-NC 4.0.",
        "source and binary forms of a thing",
        "the General Public License and the Apache License",
    ]
    rows = documents(spark, texts).select("doc_id", licences.licence_column().alias("f")).select("doc_id", "f.*").collect()
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows}
    assert got == {
        0: (0, None, None, "", ""),
        1: (0, None, None, "", ""),
        2: (2, 3, 5, "mit", "mit"),
        3: (0, None, None, "", "bsd"),
        4: (0, None, None, "", "cc-by-nc"),
        5: (0, None, None, "", ""),
        6: (2, 1, 6, "apache,gpl", "apache,gpl"),
    }


@pytest.mark.parametrize("label, text", licences.WHOLE_TEXTS)
def test_whole_licences_are_found_with_changed_words(label, text):
    scanner = licences.LicenceScanner()
    assert scanner.scan(text.encode())["score"] == 1.0
    changed = [w if i % 15 != 7 else "changed" for i, w in enumerate(words(text))]
    quoted = scanner.scan(f"{prose(1, 50)} {' '.join(changed)} {prose(2, 50)}".encode())
    assert label in quoted["labels"].split(",")
    # Fewer than MIN_MATCH words after the last changed one are no match.
    ends = [s["end"] for s in quoted["spans"] if s["label"] == label and s["first"] == 50]
    assert 0 <= 50 + len(changed) - max(ends) <= licences.MIN_MATCH
    # The first two thirds are no whole licence, but hold its opening if it has one.
    part = scanner.scan(" ".join(words(text)[: 2 * len(changed) // 3]).encode())["labels"]
    assert label in part or label not in dict(licences.OPENINGS)


def test_automaton_finds_longest_stretches():
    automaton = licences.SuffixAutomaton()
    for k, tokens in enumerate([[1, 2, 1, 2, 3], [2, 1, 2, 2]]):
        automaton.add(k, tokens)
    inside = lambda t: any(t == s[i : i + len(t)] for s in ([1, 2, 1, 2, 3], [2, 1, 2, 2]) for i in range(len(s)))
    text = [3, 1, 2, 1, 2, 2, 9, 2, 3, 1]
    found = {(end, n) for end, n, _ in automaton.maximal_matches(text)}
    longest = [max([n for n in range(1, e + 1) if inside(text[e - n : e])], default=0) for e in range(len(text) + 1)]
    ends = {(e, n) for e, n in enumerate(longest) if n and (e == len(text) or longest[e + 1] != n + 1)}
    assert found == ends
