"""Collocations: phrases whose words stand together far more often than chance would have it.

A phrase that begins or ends with a word seen ``f`` times scores at most
``1000 n / f`` among ``n`` words, so rare words promise the highest scores.  The
search is best first: it grows the phrases that hold a word from the
frontier, one word at a time, and keeps those seen often enough.  The frontier
first holds the rarest words.  The score that is then the last to be reported
bounds how frequent a word may be that could still matter, and the frontier is
widened to exactly those words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import text as tx
from tarmac.llm.tables import slot_counts, written

FIRST_FRONTIER = 4  # the search starts with words seen up to this many times the least count
FILTER_SLOTS = 1 << 20  # fixed size of the tables that tell tasks which phrases may grow
RANGE_BYTES = 16 << 20  # phrase hashes that one task counts
BLOCK_WORDS = 1 << 20  # words of one row of hashed text, whose repeated phrases are counted before they are sent

LONGEST = 5
SLOT_SHIFT = np.uint64(65 - FILTER_SLOTS.bit_length())
SPELLING_SHIFTS = (44, 22)  # two tables of independent bits, since most phrases of a text are rare and must not pass

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x09, 0x20]] = True

_SCANNED = pa.schema([("block", pa.int64()), ("words", pa.binary()), ("lang", pa.string()), ("phrase", pa.int64()), ("text", pa.string()), ("n", pa.int64())])


def phrase_hashes(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    return tx.range_hashes(sums, at, at + size)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of hashed words of many texts, 0 between pieces, each followed by its distinct words with their numbers."""
    held, number = [], 0
    for batch in batches:
        for top, bottom, data, offsets in tx.text_chunks(batch.column("text")):
            held.append(_hashed_words(batch.column("lang").slice(top, bottom - top), tx.LOWER[data], offsets))
            number += len(held[-1][0])
            if number >= BLOCK_WORDS:
                yield from _block(held)
                held, number = [], 0
    if number:
        yield from _block(held)


def _hashed_words(lang: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """All words as hashes, salted with their language, then the distinct ones with numbers, texts and languages."""
    starts, ends, first = tx.words(data, offsets, SEPARATORS)
    langs = lang.dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in langs.dictionary.to_pylist()], dtype=np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    code = langs.indices.to_numpy()[owner]
    words = tx.mix(tx.word_hashes(data, starts, ends) ^ salts[code])
    words[words == 0] = 1
    piece = np.cumsum(BREAKS[data])[starts] + owner
    new_piece = np.ones(len(words), dtype=bool)
    new_piece[1:] = piece[1:] != piece[:-1]
    stream = np.zeros(len(words) + int(new_piece.sum()), dtype=np.uint64)
    stream[np.arange(len(words)) + np.cumsum(new_piece)] = words
    names, example, counts = np.unique(words, return_index=True, return_counts=True)
    sizes = (ends - starts)[example]
    texts = tx.strings(data[tx.ranges(starts[example], sizes)], np.concatenate([[0], np.cumsum(sizes)]))
    return stream, names, counts, texts, langs.dictionary.take(pa.array(code[example]))


def _block(held: list) -> Iterator[pa.RecordBatch]:
    streams, names, counts, texts, langs = zip(*held)
    stream = np.concatenate(streams).tobytes()
    name = int.from_bytes(hashlib.blake2b(stream, digest_size=8).digest(), "little", signed=True)
    yield _filled(block=pa.array([name], pa.int64()), words=pa.array([stream], pa.binary()))
    names, example, place = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
    phrases = phrase_hashes(tx.prefix_hashes(names), np.arange(len(names)), 1)
    example = pa.array(example)
    yield _filled(lang=pa.concat_arrays(langs).take(example), phrase=pa.array(phrases.view(np.int64)), text=pa.concat_arrays(texts).take(example), n=pa.array(counts))


def _filled(**columns: pa.Array) -> pa.RecordBatch:
    """A batch of ``_SCANNED`` with nulls in the columns that are not given."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in _SCANNED], schema=_SCANNED)


class Growth:
    """What tasks need to know to grow phrases: which may be frequent, in tables of a fixed size.

    A phrase whose slot is empty is certainly out; all others are counted exactly.
    """

    def __init__(self, frequent: np.ndarray, frontier: np.ndarray):
        self.frontier = frontier
        self.grown = {1: frequent}  # by the number of words

    def candidates(self, words: np.ndarray, sums: np.ndarray, size: int) -> np.ndarray:
        """Places where a phrase of ``size`` words, one of them from the frontier, may be frequent."""
        singles = (phrase_hashes(sums, np.arange(len(words)), 1) >> SLOT_SHIFT).astype(np.int64)
        usable = self.grown[1][singles] & (words > 0)
        useless = np.concatenate([[0], np.cumsum(~usable)])
        wanted = np.concatenate([[0], np.cumsum(usable & self.frontier[singles])])
        at = np.arange(max(len(words) - size + 1, 0))
        at = at[(useless[at + size] == useless[at]) & (wanted[at + size] > wanted[at])]
        for length in range(2, size):
            for first in range(size - length + 1):  # parts without a frontier word have not been counted
                slots = (phrase_hashes(sums, at + first, length) >> SLOT_SHIFT).astype(np.int64)
                at = at[self.grown[length][slots] | (wanted[at + first + length] == wanted[at + first])]
        return at


def _summed(phrases: np.ndarray, counts: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct phrases with their total counts and the first block that has each."""
    order = np.argsort(phrases)
    phrases = phrases[order]
    heads = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]])) if len(phrases) else order
    return phrases[heads], np.add.reduceat(counts[order], heads), np.minimum.reduceat(blocks[order], heads)


def _count_phrases(streams: DataFrame, growth: Growth, size: int, min_count: int, parts: int) -> DataFrame:
    """(phrase, n, at) of the phrases of ``size`` words seen at least ``min_count`` times, with a block that has them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct phrases of each block and their numbers, as one row for each range of hashes."""
        for batch in batches:
            for block, row in zip(batch.column("block"), batch.column("words")):
                words = np.frombuffer(row.as_buffer(), dtype=np.uint64)
                sums = tx.prefix_hashes(words)
                phrases, counts = np.unique(phrase_hashes(sums, growth.candidates(words, sums, size), size), return_counts=True)
                part = ((phrases >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                names, starts = np.unique(part, return_index=True)  # hashes ascend, and so do their ranges
                cuts = [*starts.tolist(), len(part)]
                slices = list(zip(cuts, cuts[1:]))
                counts = counts.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names),
                        pa.array([block.as_py()] * len(names), pa.int64()),
                        pa.array([phrases[a:b].tobytes() for a, b in slices], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in slices], pa.binary()),
                    ],
                    names=["part", "block", "phrases", "counts"],
                )

    def add(group: pa.Table) -> pa.Table:
        lists = group.column("phrases").to_pylist()
        phrases = np.frombuffer(b"".join(lists), dtype=np.uint64)
        counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), dtype=np.int32).astype(np.int64)
        phrases, counts, blocks = _summed(phrases, counts, np.repeat(group.column("block").to_numpy(), [len(own) // 8 for own in lists]))
        often = counts >= min_count
        return pa.table({"phrase": phrases[often].view(np.int64), "n": counts[often], "at": blocks[often]})

    sent = streams.mapInArrow(send, "part int, block bigint, phrases binary, counts binary")
    return written(sent.groupBy("part").applyInArrow(add, "phrase bigint, n bigint, at bigint"), f"phrases-of-{size}")


def block_ranks(blocks: np.ndarray) -> np.ndarray:
    """The place of blocks in their order, from 1 to 65536; close blocks may tie."""
    return (blocks >> 48) + 32769


def _latest_first_blocks(counted: DataFrame, shift: int) -> np.ndarray:
    """For each slot, the highest rank among the first blocks of its phrases; 0 without any.

    The slot of a phrase is made of the bits of its hash from ``shift`` on.
    """
    slot = F.shiftrightunsigned("phrase", shift).bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int")
    rank = (F.shiftright("at", 48) + 32769).cast("int")
    found = counted.groupBy(slot.alias("slot")).agg(F.max(rank).alias("rank")).toArrow()
    ranks = np.zeros(FILTER_SLOTS, dtype=np.int32)
    ranks[found.column("slot").to_numpy()] = found.column("rank").to_numpy()
    return ranks


def _parts_of_phrases(streams: DataFrame, counted: DataFrame) -> DataFrame:
    """(phrase, n, words, heads, tails): each phrase's words, its first 1, 2, ... words, and what follows each of those.

    Each phrase is spelled by the first block that has it, so the text itself is never shuffled.  Tables of a
    fixed size tell tasks which phrases those may be; the join with the counted ones is exact.
    """
    latest = [(np.uint64(shift), _latest_first_blocks(counted, shift)) for shift in SPELLING_SHIFTS]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank, row in zip(block_ranks(batch.column("block").to_numpy()), batch.column("words")):
                words = np.frombuffer(row.as_buffer(), dtype=np.uint64)
                sums = tx.prefix_hashes(words)
                for size in range(2, LONGEST + 1):
                    phrases = phrase_hashes(sums, np.arange(max(len(words) - size + 1, 0)), size)
                    at = np.arange(len(phrases))
                    for shift, ranks in latest:
                        slots = (phrases[at] >> shift & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)
                        at = at[ranks[slots] >= rank]
                    names, which = np.unique(phrases[at], return_index=True)
                    at = at[which]
                    cuts = {"words": [(k, 1) for k in range(size)], "heads": [(0, k) for k in range(1, size)], "tails": [(k, size - k) for k in range(1, size)]}
                    lists = []
                    for own_cuts in cuts.values():
                        parts = np.stack([phrase_hashes(sums, at + first, length) for first, length in own_cuts], axis=1)
                        lists.append(pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(own_cuts), pa.int32()), pa.array(parts.ravel().view(np.int64))))
                    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *lists], names=["spelled", *cuts])

    spelled = streams.mapInArrow(spell, "spelled bigint, words array<bigint>, heads array<bigint>, tails array<bigint>")
    return counted.join(spelled, F.col("phrase") == F.col("spelled")).select("phrase", "n", "words", "heads", "tails")


def _scored_phrases(streams: DataFrame, words: DataFrame, totals: DataFrame, limits: DataFrame, min_count: int, parts: int) -> DataFrame:
    """Phrases that no longer one replaces, among those whose outer words are within their language's limit."""
    bounded = words.join(limits.withColumnRenamed("lang", "limit_lang"), F.col("lang") == F.col("limit_lang")).where("n <= most")
    growth = Growth(slot_counts(words.select("phrase"), FILTER_SLOTS) > 0, slot_counts(bounded.select("phrase"), FILTER_SLOTS) > 0)
    counted = None
    for size in range(2, LONGEST + 1):
        level = _count_phrases(streams, growth, size, min_count, parts)
        growth.grown[size] = slot_counts(level.select("phrase"), FILTER_SLOTS) > 0
        counted = counted.union(level) if counted else level
    phrases = written(_parts_of_phrases(streams, counted).dropDuplicates(["phrase"]), "grown-phrases")
    # If a longer phrase is as frequent, so is one that has only one word more.
    longer = phrases.where("size(words) > 2").select("n", F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("inner"))
    longer = longer.groupBy("inner").agg(F.max("n").alias("longer_n"))
    outer = bounded.select(F.col("phrase").alias("word"), "lang")
    kept = (
        phrases.join(longer, (F.col("phrase") == F.col("inner")) & (F.col("longer_n") >= F.col("n")), "left_anti")
        .join(outer, F.element_at("words", 1) == F.col("word"))
        .drop("word")
        .join(outer.select("word"), F.element_at("words", -1) == F.col("word"))
        .drop("word")
    )
    cuts = kept.select("phrase", "lang", F.col("n").alias("a"), F.posexplode(F.arrays_zip("heads", "tails")).alias("k", "cut")).select("phrase", "lang", "a", "k", "cut.heads", "cut.tails")
    numbers = written(words.select("phrase", "n").union(phrases.select("phrase", "n")), "phrase-numbers")
    sized = (
        cuts.join(numbers.toDF("head", "l"), F.col("heads") == F.col("head"))
        .join(numbers.toDF("tail", "r"), F.col("tails") == F.col("tail"))
        .join(totals.toDF("total_lang", "total"), F.col("lang") == F.col("total_lang"))
    )
    product = F.expr("CAST(1000 * a AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(19, 0))")
    score = F.expr("CAST((product - product % chance) / chance AS BIGINT)")
    sized = sized.withColumn("product", product).withColumn("chance", F.expr("CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0))"))
    lowest = sized.groupBy("phrase", "lang", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut"))
    return written(lowest.join(phrases.select(F.col("phrase").alias("own"), "words"), F.col("phrase") == F.col("own")).select("lang", "words", "a", "cut.l", "cut.r", "cut.n", "cut.score"), "scored-phrases")


def collocations(docs: DataFrame, *, min_count: int = 100, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words of each language, as lang, rank, phrase, a, l, r, n and score.

    Texts are compared with A-Z lowered.  Phrases do not cross line ends or the
    marks ``.,;:!?``.  Of ``n`` words, ``a`` are where the phrase begins, which
    must be ``min_count`` at least.  It is cut in two where the score
    ``floor(1000 a n / (l r))`` is lowest; its parts are seen ``l`` and ``r``
    times.  A phrase that only ever stands in the same longer one is left out.
    Equal scores are ordered by ``a``, then by phrase.  Null texts are empty, and a
    null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_column}`"), F.lit("und")).alias("lang"), F.col(f"`{text_column}`").alias("text")).where("text IS NOT NULL")
    scanned = written(texts.mapInArrow(_scan, "block bigint, words binary, lang string, phrase bigint, text string, n bigint"), "phrase-words")
    streams = scanned.where("words IS NOT NULL").select("block", "words")
    distinct = scanned.where("words IS NULL")
    words = written(distinct.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "word-counts")
    totals = written(distinct.groupBy("lang").agg(F.sum("n").alias("total")), "language-totals")
    parts = max(1, -(-8 * (totals.agg(F.sum("total")).first()[0] or 0) // RANGE_BYTES))

    limits = totals.select("lang", F.lit(FIRST_FRONTIER * min_count).cast("long").alias("most"))
    scored = _scored_phrases(streams, words, totals, limits, min_count, parts)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    last = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("last_score"))
    # A word seen more often than this cannot begin or end a phrase that reaches the last score.
    reach = F.when(F.col("found") == top, F.expr("CAST(least(CAST(1000 AS DECIMAL(19, 0)) * total / greatest(last_score, 1), total) AS BIGINT)")).otherwise(F.col("total"))
    wider = totals.join(last.withColumnRenamed("lang", "found_lang"), F.col("lang") == F.col("found_lang"), "left").select("lang", F.greatest(reach, F.lit(FIRST_FRONTIER * min_count)).alias("most"))
    wider = written(wider, "phrase-limits")
    if not wider.where(F.col("most") > FIRST_FRONTIER * min_count).isEmpty():
        scored = _scored_phrases(streams, words, totals, wider, min_count, parts)

    best = scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= top).withColumn("id", F.struct("lang", "words"))
    used = best.select("id", F.posexplode("words").alias("k", "word"))
    wanted = written(used.select(F.col("word").alias("used")).distinct(), "words-of-phrases")
    spelling = distinct.join(wanted, F.col("phrase") == F.col("used"), "left_semi").groupBy("phrase").agg(F.min("text").alias("text"))
    spelled = used.join(spelling, F.col("word") == F.col("phrase"))
    spelled = spelled.groupBy(F.col("id").alias("spelled_id")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    ranked = best.join(spelled, F.col("id") == F.col("spelled_id")).withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
