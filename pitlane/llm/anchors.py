"""Sample positions chosen by content, so that equal passages get equal samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitlane.llm.textbytes import Chunk, Fingerprints


PLACE_BITS = 28         # a chunk holds fewer bytes than this many bits can count


@dataclass
class Segments:
    """Runs of window starts that share a sample position.

    Every window of ``width`` bytes has one sample: the start of its q-gram with
    the least fingerprint, the leftmost of equals.  Windows ``first`` .. ``last``
    have the sample ``anchor``; all three count from the start of the chunk.
    """

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray      # fingerprint of the sample's q-gram


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of ``values[i:i + n]`` for every i where that range is whole."""
    count = len(values) - n + 1
    out, done = values, 1
    while done * 2 <= n:                    # of 1, 2, 4, ... values
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    return np.minimum(out[:count], out[n - done:n - done + count])


def segments(chunk: Chunk, prints: Fingerprints, width: int, q: int) -> Segments:
    """The segments of all windows inside the texts of a chunk."""
    grams = prints.windows(q)
    span = width - q + 1
    if len(grams) < span:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, np.zeros(0, np.uint64))
    # the position in the low bits makes the leftmost of equal q-grams the least
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = _least_ahead((grams & ~place) | np.arange(len(grams), dtype=np.uint64), span)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ends = np.append(starts[1:], len(least)) - 1
    anchor = (least[starts] & place).astype(np.int64)
    # keep only windows inside one text: clip each segment to the text it begins in, and
    # begin the next text's first segment at its start
    lows, highs = chunk.bounds[:-1], chunk.bounds[1:] - width
    whole = highs >= lows
    lows, highs = lows[whole], highs[whole]
    a = np.searchsorted(ends, lows)             # first and last segment of each text
    b = np.searchsorted(starts, highs, side="right") - 1
    count = b - a + 1
    text = np.repeat(np.arange(len(lows)), count)
    pick = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(a, count)
    return Segments(np.maximum(starts[pick], lows[text]), np.minimum(ends[pick], highs[text]),
                    anchor[pick], grams[anchor[pick]])

