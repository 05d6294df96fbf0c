"""A gap-weighted subsequence kernel between words, for many words at once.

Two strings are alike if they have letters in common in the same order.  Every subsequence of ``ORDER`` bytes that both hold counts
``DECAY`` to the power of the bytes it spans in each, so inserted, missing or spaced letters weaken a match and don't end it.
"""

from __future__ import annotations

import numpy as np

from martkit.llm import text as tx

ORDER = 4
DECAY = 0.6


def kernel(words: tx.Texts, other: bytes, order: int = ORDER, decay: float = DECAY) -> np.ndarray:
    """The kernel of each word with one other string.

    Weights are kept as multiples of the decay up to the current position.  This turns the kernel's recursion into running sums,
    which bytes that the other string lacks don't change, so these are left out.
    """
    value = np.zeros(len(words.offsets) - 1, np.float32)
    letters = np.frombuffer(other, np.uint8)
    match = (np.arange(256)[:, None] == letters).astype(np.float32)
    use = np.flatnonzero(match.any(1)[words.data])
    first = np.searchsorted(use, words.offsets)
    count = np.diff(first)
    # With fewer bytes in common than a subsequence has, nothing can match.
    rows = np.flatnonzero(count >= order)
    rows = rows[np.argsort(-count[rows], kind="stable")]
    if not len(rows) or len(letters) < order:
        return value

    at = np.arange(len(letters))
    ending = np.cumsum(match * np.float32(decay) ** (2 - at), axis=1, dtype=np.float32)
    last = match * np.float32(decay) ** at
    first, count, begin = first[rows], count[rows], words.offsets[rows]
    # sums[i][:, b]: common subsequences of i + 1 bytes that end by position b of the other string.
    sums = np.zeros((order - 1, len(rows), len(letters)), np.float32)
    total = np.zeros(len(rows), np.float32)
    for step in range(int(count[0])):
        live = int(np.searchsorted(-count, -step, "left"))
        place = use[first[:live] + step]
        byte, weight = words.data[place], np.float32(decay) ** (place - begin[:live]).astype(np.float32)
        if step >= order - 1:
            total[:live] += weight * np.einsum("ij,ij->i", last[byte][:, 1:], sums[-1, :live, :-1])
        found = match[byte][:, 1:]
        for i in range(min(order - 2, step), 0, -1):
            sums[i, :live, 1:] += np.cumsum(found * sums[i - 1, :live, :-1], axis=1)
        sums[0, :live] += ending[byte] / weight[:, None]
    value[rows] = total
    return value


def gram(strings: list[bytes], order: int = ORDER, decay: float = DECAY) -> np.ndarray:
    """The kernel between all of a few strings."""
    texts = tx.Texts(np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)]))
    return np.stack([kernel(texts, s, order, decay) for s in strings]).astype(float) if strings else np.zeros((0, 0))
