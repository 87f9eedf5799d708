"""Find and collapse word sequences that repeat over and over within a text.

A run is a stretch of words in which every word equals the one ``period`` words
before it, with at least four periods and six words.  Along the diagonal of its
period, a run matches itself over three periods at least, so every run holds two
neighbouring occurrences of a word gram of that length.  The grams of a text are
indexed for periods of 1, 2 to 3, 4 to 7 words and so on; grams that occur once
leave the index.  Pairs of neighbouring occurrences are the seeds.  For each lag,
seeds inside the words that the seed before them covers are left out, and
the others are extended both ways as far as the words match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text as tx
from tarmac.llm.passages import join_words

MIN_PERIODS, MIN_WORDS = 4, 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts of hashed words, by start and period.

    The words of text ``i`` are ``first[i]:first[i + 1]``.
    """
    sums = tx.prefix_hashes(words)
    salts = tx.mix(np.arange(1, len(first), dtype=np.uint64) * np.uint64(tx.BASE))
    at = np.arange(len(words))
    found = [(at[:0], at[:0], at[:0])]
    shortest = 1
    while len(at):
        overlap = max((MIN_PERIODS - 1) * shortest, MIN_WORDS - 1 if shortest == 1 else 0)
        owner = np.searchsorted(first, at, side="right") - 1
        fits = at + overlap <= first[owner + 1]
        at, owner = at[fits], owner[fits]
        grams = tx.range_hashes(sums, at, at + overlap) ^ salts[owner]
        again = _repeated(grams)
        at, grams = at[again], grams[again]
        order = np.argsort(grams, kind="stable")
        one, two = at[order[:-1]], at[order[1:]]
        lag = two - one
        seeds = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (lag >= shortest) & (lag < 2 * shortest))
        found.append(_extend(sums, first, one[seeds], lag[seeds], overlap))
        shortest *= 2
    start, end, period = (np.concatenate(part) for part in zip(*found))
    long_enough = end - start >= np.maximum(MIN_PERIODS * period, MIN_WORDS)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _repeated(values: np.ndarray) -> np.ndarray:
    """Ascending places of the values that occur more than once."""
    order = np.argsort(values)
    same = np.concatenate([[False], values[order[1:]] == values[order[:-1]], [False]])
    return np.sort(order[same[1:] | same[:-1]]) if len(values) else order


def _extend(sums: np.ndarray, first: np.ndarray, at: np.ndarray, lag: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and lag of the maximal stretches around the seeds."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    open_seeds = np.ones(len(at), dtype=bool)
    open_seeds[1:] = (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + overlap)
    at, lag = at[open_seeds], lag[open_seeds]
    owner = np.searchsorted(first, at, side="right") - 1

    def matching(low: np.ndarray, high: np.ndarray, sign: int) -> np.ndarray:
        """How many words from each seed on, or before it, equal those one lag later."""
        while np.any(low < high):
            middle = (low + high + 1) // 2
            begin, end = (at, at + middle) if sign > 0 else (at - middle, at)
            same = tx.range_hashes(sums, begin, end) == tx.range_hashes(sums, begin + lag, end + lag)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    after = matching(np.full(len(at), overlap), first[owner + 1] - at - lag, 1)
    before = matching(np.zeros(len(at), np.int64), at - first[owner], -1)
    stretches = np.unique(np.stack([at - before, at + after + lag, lag]), axis=1)
    return stretches[0], stretches[1], stretches[2]


def collapse_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, runs and text, the words that are left, joined by single spaces.

    ``runs`` lists (start, length, period) by start and period, in words counted
    from 0.  A word goes if it stands in any run after the run's first period.
    Null texts have no words, no runs and an empty text.  Rows that share an id,
    or have none, are rows of their own.  A text is searched whole by one task,
    which takes about 100 bytes of memory for each word.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, bottom, data, offsets in tx.text_chunks(batch.column("text")):
                starts, ends, first = tx.words(data, offsets)
                start, end, period = find_runs(tx.word_hashes(data, starts, ends), first)
                cover = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, end, -1)
                text = join_words(data, starts, ends, first, np.cumsum(cover)[:-1] == 0)
                bounds = np.searchsorted(start, first)
                place = start - first[np.searchsorted(first, start, side="right") - 1]
                runs = pa.StructArray.from_arrays([pa.array(place), pa.array(end - start), pa.array(period)], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(top, bottom - top), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), text], names=["doc_id", "runs", "text"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equal ones, the first counts,
    then the one with the shorter period.  Without runs, its columns are null.
    """
    # Runs are in order of start and period, so the first of equally strong ones stays.
    strongest = F.expr("aggregate(runs, get(runs, 0), (a, b) -> IF(a.length * b.period < b.length * a.period, b, a))")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"), listed.alias("listed"), "text")
    return found.select(
        "doc_id",
        "n_runs",
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("listed", lambda r: F.concat(r, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
