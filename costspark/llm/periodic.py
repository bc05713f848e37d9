"""Periodic runs: stretches of words that repeat over and over, such as a looping line or table row.

Short periods are found by comparing the words with themselves some places on.  Longer ones use string
synchronising sets: at each dyadic scale, hashes pick positions that depend on the nearby words alone, so
a repeated stretch has them at the same places.  Neighbouring positions with equal words around them
propose a period, and the proposal is extended as far as it holds.  Stretches of a much smaller period get
no positions at a scale; their runs are known from the scales before.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costspark.llm.frames import add_columns
from costspark.llm.words import WHITE_SPACE_WORDS, mix, split_words, text_bytes

LEAST_PERIODS = 4   # how often a run repeats its period at least
LEAST_WORDS = 6     # words that a run has at least
FIRST_SCALE = 8     # shorter periods are found by direct comparison

_BASE = 0x9E3779B97F4A7C15
_NONE = np.iinfo(np.uint64).max


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return tuple(out)


class _Prints:
    """Fingerprints of any stretch of a sequence."""

    def __init__(self, x: np.ndarray):
        self.size = len(x)
        powers, self.inverse = _powers(1 << len(x).bit_length())
        self.sums = np.r_[np.uint64(0), np.cumsum(x * powers[:len(x)])]

    def of(self, start: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def every(self, size: int) -> np.ndarray:
        """Those of all stretches of ``size``, in order."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:self.size - size + 1])

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How far the sequence is equal from a < b on, or up to them."""
        out = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(self.size.bit_length())[::-1]:
            fits = (b + out + step <= self.size) if forward else (a - out - step >= 0)
            some = np.flatnonzero(fits)
            x, y = ((z + out)[some] if forward else (z - out - step)[some] for z in (a, b))
            out[some[self.of(x, step) == self.of(y, step)]] += step
        return out


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours; ``width`` is one more than a power of two."""
    wide, size = x, 1
    while size < width - 1:
        wide = np.minimum(wide[:-size], wide[size:])
        size *= 2
    return np.minimum(wide[:-1], wide[1:])


def _short(x: np.ndarray, period: int) -> np.ndarray:
    """Start, end and period of the runs of one short period."""
    same = np.r_[False, x[period:] == x[:-period], False]
    start, end = np.flatnonzero(np.diff(same.view(np.int8))).reshape(-1, 2).T
    long = end - start + period >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return np.array([start[long], end[long] + period, np.full(long.sum(), period)])


def _proposed(prints: _Prints, known: np.ndarray, scale: int) -> np.ndarray:
    """Start, end and period of the runs with a period from ``scale`` to twice that."""
    order = prints.every(scale)
    # Words with a period of a quarter of the scale or less have no place in the order; they lie in known runs.
    start, end, period = known[:, (known[2] * LEAST_PERIODS <= scale) & (known[1] - known[0] >= scale)]
    change = np.zeros(len(order) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end - scale + 1, -1)
    order[np.cumsum(change)[:-1] > 0] = _NONE
    least = _least(order, scale + 1)
    at = np.flatnonzero((least != _NONE) & ((least == order[:-scale]) | (least == order[scale:])))
    # Equal contexts next to each other propose their distance as a period.
    context = prints.of(at, 2 * scale)
    by_context = np.argsort(context, kind="stable")
    context, at = context[by_context], at[by_context]
    period = np.diff(at)
    found = np.flatnonzero((context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale))
    a, b, period = at[found], at[found + 1], period[found]
    start, end = a - prints.common(a, b, False), b + prints.common(a, b, True)
    return np.array([start, end, period])[:, end - start >= LEAST_PERIODS * period]


def find_runs(x: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of all runs in a sequence of codes, by start and then period.

    ``longest`` bounds the length of a run.
    """
    found = np.concatenate([np.zeros((3, 0), np.int64), *(_short(x, p) for p in range(1, min(FIRST_SCALE, len(x))))], axis=1)
    scale, prints = FIRST_SCALE, _Prints(x) if longest >= LEAST_PERIODS * FIRST_SCALE else None
    while scale * LEAST_PERIODS <= longest:
        found = np.concatenate([found, _proposed(prints, found, scale)], axis=1)
        scale *= 2
    # A run also repeats with every multiple of its period.
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    new = np.r_[True, (np.diff(found[:2]) != 0).any(axis=0)][:found.shape[1]]
    found = found[:, new]
    return found[:, np.lexsort((found[2], found[0]))]


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text without their repetitions.

    A run is a stretch of words that repeats its first ``period`` words four times or more (the last
    time perhaps in part), has six words or more, and can't be extended.  ``runs`` lists them by start and
    period; words are counted from 0 and are runs of anything but ASCII white space.  ``collapsed`` keeps
    the first period of each run and all words outside of runs, joined by blanks; ``n_words`` counts the
    words before that.  A null text has no words and stays null.  Columns of these names, in any case,
    are replaced.
    """

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(batch.schema.get_field_index(text))
        n_words, sizes, runs, texts = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), [np.zeros((3, 0), np.int64)], []
        for words in split_words(column, WHITE_SPACE_WORDS):
            n = np.diff(words.first)
            rows, owner = len(n), words.owner
            n_words[words.row:words.row + rows] = n
            # A code of its own stands behind each text, so no run goes on into the next.
            heads = words.first[:-1] + np.arange(rows)
            codes = mix(np.arange(len(words.code) + rows, dtype=np.uint64) ^ np.uint64(_BASE))
            codes[np.arange(len(words.code)) + owner] = words.code
            start, end, period = find_runs(codes, int(n.max(initial=0)))
            row = np.searchsorted(heads, start, side="right") - 1
            sizes[words.row:words.row + rows] = np.bincount(row, minlength=rows)
            runs.append(np.array([start - heads[row], end - start, period]))
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            keep = np.flatnonzero(np.cumsum(change)[np.arange(len(words.code)) + owner] == 0)
            # Each word that stays takes one byte of white space along, unless it is the last of its text.
            more = np.r_[np.diff(owner[keep]) == 0, False][:len(keep)]
            inside = np.zeros(len(words.data) + 1, np.int64)
            inside[words.start[keep]] += 1
            inside[words.end[keep] + more] -= 1
            inside = np.cumsum(inside)[:-1] > 0
            edges = text_bytes(column.slice(words.row, rows))[1]
            offsets = np.r_[0, np.cumsum(inside)][edges - edges[0]].astype(np.int64)
            data = np.where(WHITE_SPACE_WORDS.inside[words.data], words.data, 32).astype(np.uint8)[inside]
            texts.append(pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())))
        kept = pc.if_else(column.is_valid(), pa.concat_arrays(texts).cast(pa.string()), pa.scalar(None, pa.string()))
        own = pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(runs, axis=1))), names=["start", "length", "period"])
        return [pa.array(n_words), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), own), kept]

    return add_columns(docs, "n_words long, runs array<struct<start long, length long, period long>>, collapsed string", find)


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, in part or in full; the first one where equal."""
    better = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(better(run, best), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return periodic_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))

