"""Signatures against exact similarities, and groups against all pairs."""

import numpy as np

from telcomart.llm import near_duplicates
from telcomart.llm.components import components
from telcomart.llm.dart_minhash import signatures
from telcomart.session import checkpoint_dir
from tests.llm.texts import documents, prose, words


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    items = rng.integers(1, 2**62, 300)
    other = np.r_[rng.integers(1, 2**62, 60), items[60:]]
    one, two = rng.random(300) * 3, rng.random(300) * 3
    found = signatures(np.repeat([0, 1], 300), np.r_[items, other], 2, 4000, np.r_[one, two])
    least, most = np.minimum(one, two)[60:].sum(), np.maximum(one, two)[60:].sum() + one[:60].sum() + two[:60].sum()
    assert abs((found[0] == found[1]).mean() - least / most) < 0.04


def changed(text, seed, places):
    found = text.split()
    for k in np.random.default_rng(seed).choice(len(found), places, replace=False):
        found[k] = f"new{seed}x{k}"
    return " ".join(found)


def groups_by_all_pairs(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {("", t or "")})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    return dict(enumerate(group))


def test_groups_equal_all_pairs(spark):
    checkpoint_dir(spark)
    passage = prose(90, 120)
    texts = [None, "", "?!", "?!", "!?", "one two", "One, two.", "one two three"]
    texts += [prose(k, 80) for k in range(8)]
    texts += [changed(prose(20, 400), k, 6) for k in range(30)]  # copies of a text that is not there
    texts += [passage + " " + prose(100 + k, 20) for k in range(25)]  # alike, but not enough
    texts += [prose(20, 400), prose(3, 80)]
    found = near_duplicates.duplicate_groups(documents(spark, texts))
    assert {r.doc_id: r.group_id for r in found.collect()} == groups_by_all_pairs(texts)
    kept = near_duplicates.remove_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(groups_by_all_pairs(texts).values())
    assert near_duplicates.duplicate_groups(documents(spark, texts).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    checkpoint_dir(spark)
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(101, 100), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 41)} | {(101, 100)}
