"""Winnowed anchors: content-chosen blocks of word windows."""

from __future__ import annotations

import numpy as np

from hourlake.llm.words import Words, mix

_POSITION = np.uint64(0xFFFFFFFF)
_STEP = 0xF1357AEA2E62A9C5


def anchor_blocks(words: Words, window: int, gram: int):
    """Runs of consecutive windows that have the same anchor.

    A window's anchor is its word n-gram with the smallest hash, the first of
    equals. Equal windows have their anchor in the same place, wherever they are.
    Returns per run: document, first window (its word in the document), number of
    windows, anchor hash, and a hash of all words that the run's windows cover.
    """
    hashes = words.windows(gram)
    inside = window - gram + 1
    n = len(hashes) - inside + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= inside:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    anchor = (np.minimum(least[:n], least[inside - span:inside - span + n]) & _POSITION).astype(np.int64)
    at = np.arange(n)
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:n]
    whole = at + window <= words.first[document + 1]
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
    starts = np.flatnonzero(new)
    last = whole.copy()
    last[:-1] &= new[1:] | ~whole[1:]
    counts = np.flatnonzero(last) - starts + 1
    ends = starts + counts + window - 1
    powers = np.full(len(words.hash), _STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * powers)])
    inverse = np.full(len(words.hash), pow(_STEP, -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    covered = (sums[ends] - sums[starts]) * inverse[starts]
    covered = mix(covered + (anchor[starts] - starts).astype(np.uint64) * np.uint64(1 << 32) + counts.astype(np.uint64))
    document = document[starts]
    return document, starts - words.first[document], counts, hashes[anchor[starts]], covered
