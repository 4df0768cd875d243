"""Words of texts inside Python tasks.

Texts stay UTF-8 bytes: one table lower-cases A-Z and blanks every ASCII
character that is no letter or digit, and bytes of other characters are
always part of a word. That equals matching ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+``
in the text with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, which bounds the
#: memory for their words; one longer text is a group of its own.
GROUP_BYTES = 4 << 20

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def byte_groups(column: pa.Array, max_bytes: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 (null: empty), in order, in groups."""
    group, size = [], 0
    for i in range(len(column)):
        text = column[i].as_buffer()
        text = text.to_pybytes() if text is not None else b""
        if group and size + len(text) > max_bytes:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def word_hashes(texts: list[bytes], hash_word: Callable[[bytes], int] = hash) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and each text's word count.

    Python's own hashes hold within one process only; pass another function
    where hashes of different tasks meet.
    """
    lists = [words(t) for t in texts]
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    hashes = np.empty(int(counts.sum()), np.int64)
    at = 0
    for found in lists:
        hashes[at : at + len(found)] = np.fromiter(map(hash_word, found), np.int64, len(found))
        at += len(found)
    return hashes, counts
