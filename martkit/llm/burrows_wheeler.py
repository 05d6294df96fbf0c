"""Burrows-Wheeler transforms of text shards, merged by refining their interleaving.

A transform lists, for the sorted suffixes of a shard, the symbols that stand before them.  Shards are sorted one by one and
keep their order from then on.  To merge them, their transforms are first put one after another, and only the interleaving changes:
each round reads the symbols in the current order and deals them out by value, which tells from which shard the next suffix
comes, one more step of text taken into account, without the text and without sorting suffixes again.  Suffixes that no round has told
apart share a common prefix, so after n steps the blocks between boundaries are exactly the repeated strings of that length.

The alphabet is not single bytes but groups of ``step`` neighbouring ones, numbered by hash, so a round orders the
suffixes by ``step`` more bytes.  The order of the groups is arbitrary; which strings repeat doesn't depend on it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martkit.llm.text import Texts, prefix_sums, range_hashes

SHARD_BYTES = 1 << 16
#: Bytes in a symbol, at most.
STEP = 20


class Collection(NamedTuple):
    """Strings with ``step`` end marks each.

    ``before`` has a code for the ``step`` bytes before each position (0 at the start of a string), ``ends`` the positions of all
    end marks, ``starts`` those of the strings.
    """

    before: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    step: int


def collect(texts: Texts, length: int) -> Collection:
    """Lay out strings for comparison over ``length`` bytes."""
    step = max(n for n in range(1, STEP + 1) if length % n == 0)
    sizes = np.diff(texts.offsets)
    starts = texts.offsets[:-1] + step * np.arange(len(sizes))
    laid = np.zeros(len(texts.data) + step * len(sizes), np.uint64)
    laid[np.arange(len(texts.data)) + np.repeat(step * np.arange(len(sizes)), sizes)] = texts.data.astype(np.uint64) + np.uint64(1)
    at = np.arange(len(laid) - step)
    _, codes = np.unique(range_hashes(prefix_sums(laid), at, at + step), return_inverse=True)
    before = np.zeros(len(laid), np.uint32)
    before[step:] = codes + 1
    before[(starts[:, None] + np.arange(step)).ravel()] = 0
    return Collection(before, ((starts + sizes)[:, None] + np.arange(step)).ravel(), starts, step)


def _by_value(symbols: np.ndarray) -> np.ndarray:
    """A stable order, one half of the bits after the other."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    if len(symbols) and symbols.max() > 0xFFFF:
        order = order[np.argsort((symbols >> 16).astype(np.uint16)[order], kind="stable")]
    return order


def _deal(symbols: np.ndarray, block: np.ndarray, heads: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: which places move on, in their new order behind ``heads`` end marks, and the new block of every place."""
    used = np.flatnonzero(symbols)
    used = used[_by_value(symbols[used])]
    symbol, old = symbols[used], block[used]
    new = np.ones(len(used), np.int32)
    new[1:] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
    return used, np.concatenate([np.arange(heads, dtype=np.int32), np.cumsum(new, dtype=np.int32) + np.int32(heads - 1)])


def sort_shard(strings: Collection, positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes of a shard in order; end marks come first and differ, so no two suffixes are equal."""
    order, ends = positions.astype(np.int32), ends.astype(np.int32)
    block = np.zeros(len(order), np.int32)
    while len(order) and block[-1] < len(order) - 1:
        used, block = _deal(strings.before[order], block, len(ends))
        order = np.concatenate([ends, order[used] - np.int32(strings.step)])
    return order


def merge(transforms: list[np.ndarray], heads: list[int], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by their transforms alone, each with its number of end marks.

    Returns the merged place of every suffix, shard by shard in the shard's own order, and the block of every place.  Suffixes in one
    block agree in their first ``steps`` symbols.
    """
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    first = np.repeat(np.arange(len(transforms), dtype=np.uint16), heads)
    place, block = np.arange(len(symbols)), np.zeros(len(symbols), np.int32)
    for _ in range(steps):
        current = np.empty_like(symbols)
        current[place] = symbols
        used, block = _deal(current, block, len(first))
        shard = np.concatenate([first, shard[used]])
        place = np.argsort(shard, kind="stable")
    return place, block


def repeated_intervals(texts: Texts, length: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of all shards; returns the block of every suffix and the starts of the strings among them.

    Two suffixes of at least ``length`` bytes are in one block exactly when their first ``length`` bytes are equal.
    """
    strings = collect(texts, length)
    bounds = np.append(strings.starts, len(strings.before))
    # Shards are numbered with 16 bits.
    shard_bytes = max(shard_bytes, len(strings.before) >> 15)
    cuts = np.unique(np.searchsorted(bounds, np.arange(0, len(strings.before), shard_bytes)))
    cuts = np.append(cuts[cuts < len(strings.starts)], len(strings.starts))
    orders, heads = [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = strings.ends[a * strings.step : b * strings.step]
        orders.append(sort_shard(strings, np.arange(bounds[a], bounds[b]), own))
        heads.append(len(own))
    place, block = merge([strings.before[order] for order in orders], heads, length // strings.step)
    of = np.empty(len(place), np.int32)
    of[np.concatenate(orders)] = block[place]
    return of, strings.starts
