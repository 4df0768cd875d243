"""DartMinHash signatures of weighted sets.

Every element owns a strip as wide as its weight, and darts land on it at
times and places that depend only on the element. A coordinate's value is the
first dart that hits it. Two sets agree in a coordinate with the probability
of their weighted Jaccard similarity, and a signature costs about as many
darts as it has coordinates, times their logarithm, however large the set.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Uniform in (0, 1] from the top bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(
    sets: np.ndarray, elements: np.ndarray, n_sets: int, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """One row of ``size`` unsigned 32-bit values per set.

    ``sets`` and ``elements`` (64-bit hashes) name the members of all sets in
    a row; ``weights`` defaults to 1. Without weights a repeated member counts
    once, since its darts are the same. Sets without members get zeros.
    """
    elements = mix(elements.astype(np.uint64))
    room = np.ones(len(elements))
    if weights is not None:  # one strip of width 1 for each begun unit of weight
        strips = np.ceil(weights).astype(np.int64)
        layer = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
        sets, elements = np.repeat(sets, strips), np.repeat(elements, strips)
        room = np.minimum(np.repeat(weights, strips) - layer, 1.0)
        elements = np.where(layer > 0, mix(elements + layer.astype(np.uint64) * _GOLDEN), elements)
    out = np.zeros((n_sets, size), np.uint32)
    total = np.bincount(sets, room, n_sets)
    # Until this time every coordinate is hit, most likely.
    until = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    missing = total > 0
    while missing.any():
        if not missing.all():
            chosen = missing[sets]
            sets, elements, room = sets[chosen], elements[chosen], room[chosen]
        _throw(sets, elements, room, until, out, missing)
        until = until * 2
    return out


def _throw(sets, elements, room, until, out, missing) -> None:
    """Throw the darts of each missing set up to its time; keep full rows."""
    size = out.shape[1]
    time = np.zeros(len(elements))
    found = []
    number = 0
    owner, seed, width = sets, elements, room
    while len(seed):
        number += 1
        dart = mix(seed + np.uint64(number * int(_GOLDEN) % 2**64))
        time = time - np.log(_unit(dart))
        early = time < until[owner]
        owner, seed, width, time, dart = owner[early], seed[early], width[early], time[early], dart[early]
        place = mix(dart + _GOLDEN)
        hits = _unit(mix(place)) <= width if (width < 1).any() else slice(None)
        found.append((owner[hits] * size + (place[hits] % np.uint64(size)).astype(np.int64), time[hits], dart[hits]))
    cell, when, dart = (np.concatenate(x) for x in zip(*found))
    first = np.full(out.size, np.inf)
    np.minimum.at(first, cell, when)
    earliest = when == first[cell]
    values = np.zeros(out.size, np.uint32)
    values[cell[earliest]] = (dart[earliest] >> np.uint64(32)).astype(np.uint32)
    full = missing & np.isfinite(first.reshape(out.shape)).all(axis=1)
    out[full] = values.reshape(out.shape)[full]
    missing &= ~full
