"""Runs in which a text repeats itself word for word, found by multi-scale minimizers.

A run is a stretch of words that repeats with a period, at least three times.
Periods are looked for scale by scale.  At each scale, k-grams of words at least
as long as any period of the scale are hashed, and the least hash of every
window is marked.  Equal windows mark equal places, so inside a run the marks
recur at exactly the period, and two equal marks in a row are a seed that is
extended word by word in both directions.  Periods too short for that are found
by comparing the text with itself shifted by each of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
#: Periods up to this are found by shifting the text.
SHORT_PERIODS = MIN_WORDS // MIN_REPEATS
#: Texts are searched together until they have so many words; a longer text is a block of its own.
BLOCK_WORDS = 1 << 18

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every pair."""
    a = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    a = (a ^ (a >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return a ^ (a >> np.uint64(29))


def _marks(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the first least hash of every window of ``width`` hashes, ascending, each once."""
    at, least, reach = np.arange(len(hashes)), hashes, 1
    while reach < width and len(at):
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        reach += step
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def _same_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays of one length have in common from the start."""
    step, done = 64, 0
    while done < len(a):
        unlike = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(unlike):
            return done + int(unlike[0])
        done, step = done + step, 2 * step
    return len(a)


def _is_least(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run of this period has no shorter one; a shorter one would divide it."""
    divisors = (period // k for k in range(2, period + 1) if period % k == 0)
    return all((words[start:start + period] != words[start + d:start + d + period]).any() for d in divisors)


def _short_runs(words: np.ndarray):
    for period in range(1, min(SHORT_PERIODS, len(words) - 1) + 1):
        unlike = np.flatnonzero(words[period:] != words[:-period])
        edges = np.concatenate(([-1], unlike, [len(words) - period]))
        gaps = np.diff(edges) - 1
        for k in np.flatnonzero(gaps + period >= max(MIN_WORDS, MIN_REPEATS * period)):
            yield int(edges[k]) + 1, int(gaps[k]) + period, period


def _long_runs(words: np.ndarray, lengths: np.ndarray):
    """Runs of periods above SHORT_PERIODS; ``lengths`` has the size of every text, the longest first."""
    grams, low = [_mixed(words.view(np.uint64), np.uint64(1))], SHORT_PERIODS + 1
    ends = np.cumsum(lengths + 1)
    while long := int(np.searchsorted(-lengths, -MIN_REPEATS * low, "right")):
        high, end = low * 3 // 2, int(ends[long - 1])
        while 2 << (len(grams) - 1) <= high:  # grams[j] has the hashes of 2**j words from each place on
            half = 1 << (len(grams) - 1)
            grams.append(_mixed(grams[-1][:-half], grams[-1][half:]))
        half = 1 << (len(grams) - 1)
        hashes = _mixed(grams[-1][:max(end - high, 0)], grams[-1][high - half:max(end - half, 0)])
        # A window's words and the same ones a period later lie within three periods.
        marks = _marks(hashes, 2 * low - high + 1)
        order = marks[np.argsort(hashes[marks], kind="stable")]
        apart = np.diff(order)
        seeds = np.flatnonzero((apart >= low) & (apart <= high) & (hashes[order[1:]] == hashes[order[:-1]]))
        places = defaultdict(list)
        for at, period in sorted(zip(order[seeds].tolist(), apart[seeds].tolist())):
            places[period].append(at)
        for period, starts in places.items():
            i = 0
            while i < len(starts):
                at = starts[i]
                stop = at + _same_for(words[at:-period], words[at + period:])
                start = at - _same_for(words[:at][::-1], words[period:at + period][::-1])
                if stop + period - start >= max(MIN_WORDS, MIN_REPEATS * period):
                    yield start, stop + period - start, period
                i = bisect_left(starts, stop, i + 1)
        low = high + 1


def find_runs(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """All runs of every text, a list of words: (start, length, period) by start, then period.

    A run has the given period and no shorter one, MIN_REPEATS periods and
    MIN_WORDS words at least, and no neighbouring word continues it.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number = defaultdict(count(1).__next__)
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    words = np.empty(int((lengths + 1).sum()), np.int64)
    for k, i in enumerate(order):
        words[starts[k]:starts[k] + lengths[k]] = np.fromiter(map(number.__getitem__, texts[i]), np.int64, lengths[k])
        words[starts[k] + lengths[k]] = -k - 1  # no run goes past the end of a text
    found = [[] for _ in texts]
    for start, length, period in [*_short_runs(words), *_long_runs(words, lengths)]:
        if _is_least(words, start, period):
            k = int(np.searchsorted(starts, start, "right")) - 1
            found[order[k]].append((start - int(starts[k]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that stay when every run keeps its first period only."""
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period:start + length] = False
    return words if stays.all() else [words[i] for i in np.flatnonzero(stays)]


def periodic_runs(text: Column) -> Column:
    """Runs of every text and the text without their repeats.

    A struct of ``n_words``, ``runs`` (an array of ``start``, ``length`` and
    ``period``, counted in words from 0, by start, then period) and
    ``collapsed``, the words that no run repeats, joined by a blank.  Words are
    what blanks, tabs and line breaks separate.  Null and empty texts have no
    words, no runs and an empty ``collapsed``.
    """
    def blocks(texts: pa.Array):
        block, size = [], 0
        for value in texts:
            block.append((value.as_py() or "").encode("utf-8", "surrogatepass").split())
            size += len(block[-1])
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
        yield block

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        sizes, found, kept = [], [], []
        for block in blocks(texts):
            runs = find_runs(block)
            sizes += map(len, block)
            found += [[dict(zip(("start", "length", "period"), r)) for r in of] for of in runs]
            kept += [b" ".join(collapse(words, of)).decode("utf-8", "surrogatepass") for words, of in zip(block, runs)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(RUN)),
                                           pa.array(kept, pa.string())], ["n_words", "runs", "collapsed"])

    return search(text.cast("string"))
