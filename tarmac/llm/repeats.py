"""Remove byte strings that occur more than once in a corpus, with suffix arrays.

Equal strings of ``length`` bytes have the same smallest 16-byte gram by hash, at
the same place.  The strings that share one occurrence of such an anchor form a
segment, and segments with the same anchor go to one shard.  Each shard sorts
its suffixes, and a string is repeated if its suffix shares ``length`` bytes with
a neighbour.  Equal segments are sorted once; their number shows that they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text as tx
from tarmac.llm.suffixes import common_prefixes, suffix_array
from tarmac.llm.tables import written

GRAM = 16
SHARD_BYTES = 1 << 20  # text of a shard; sorting takes about 150 bytes for each

_SEGMENT = "anchor bigint, body bigint, doc bigint, start bigint, strings bigint"


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, first byte and number of strings of every segment."""
    at, _ = tx.windows(offsets, length)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), at, at
    sums = tx.prefix_hashes(tx.BYTE_CODES[data])
    grams = np.arange(len(data) - GRAM + 1)
    # The upper half ranks grams by hash, the lower half settles ties by place.
    least = (tx.range_hashes(sums, grams, grams + GRAM) & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    wide, step = length - GRAM + 1, 1
    while 2 * step <= wide:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (np.minimum(least[at], least[at + wide - step]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(at) != 1)]))
    number = np.diff(np.append(heads, len(at)))
    starts, anchor = at[heads], anchor[heads]
    return tx.range_hashes(sums, anchor, anchor + GRAM), tx.range_hashes(sums, starts, starts + number + length - 1), starts, number


def repeated_in_shard(group: pa.Table, length: int) -> pa.Table:
    """(anchor, body, repeated): one bit for each string of a segment, set if it occurs again in the shard."""
    texts = group.column("text").to_pylist()
    sizes = np.array([len(t) + 1 for t in texts])
    symbols = np.ones(int(sizes.sum()), dtype=np.uint16)  # 1 ends each text
    ends = np.cumsum(sizes)
    content = np.ones(len(symbols), dtype=bool)
    content[ends - 1] = False
    symbols[content] = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint16) + 2
    array = suffix_array(symbols)
    shared = common_prefixes(symbols, array, length) >= length
    repeated = shared.copy()
    repeated[array[:-1]] |= shared[array[1:]]
    repeated |= np.repeat(group.column("copies").to_numpy() > 1, sizes)
    bits = [np.packbits(repeated[a : a + n - length]).tobytes() for a, n in zip(ends - sizes, sizes)]
    return pa.table({"anchor": group.column("anchor"), "body": group.column("body"), "repeated": pa.array(bits, pa.binary())})


def remove_repeated_strings(docs: DataFrame, *, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are left.

    A byte goes if a string of ``length`` bytes around it also starts anywhere
    else, in the same text or another.  ``n_spans`` counts the maximal runs
    removed.  Null texts are empty.  Rows without an id take no part; rows that
    share an id have their strings removed at the same places.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for first, last, data, offsets in tx.text_chunks(batch.column("text")):
                anchor, body, start, strings = segments(data, offsets, length)
                owner = np.searchsorted(offsets, start, side="right") - 1
                yield pa.RecordBatch.from_pydict(
                    {"anchor": anchor.view(np.int64), "body": body.view(np.int64), "doc": ids[first:last][owner], "start": start - offsets[owner], "strings": strings.astype(np.int64)}
                )

    found = written(texts.mapInArrow(cut, _SEGMENT), "segments")
    distinct = written(found.groupBy("anchor", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "strings")).alias("first")), "distinct-segments")
    shared = written(distinct.groupBy(F.col("anchor").alias("shared_anchor")).agg(F.sum("copies").alias("total")).where("total > 1").select("shared_anchor"), "shared-anchors")
    chosen = written(distinct.join(shared, F.col("anchor") == F.col("shared_anchor")).select("anchor", "body", "copies", "first.*"), "shared-segments")
    size = chosen.agg(F.sum(F.col("strings") + length)).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    wanted = chosen.groupBy(F.col("doc").alias("wanted_doc")).agg(F.collect_list(F.struct("anchor", "body", "copies", "start", "strings")).alias("wanted"))
    cuts = texts.join(wanted, F.col("doc") == F.col("wanted_doc")).select(F.encode("text", "utf-8").alias("bytes"), F.explode("wanted").alias("w"))
    piece = F.substring("bytes", F.col("w.start").cast("int") + 1, (F.col("w.strings") + length - 1).cast("int"))
    cuts = cuts.select("w.anchor", "w.body", "w.copies", piece.alias("text"))

    def search(group: pa.Table) -> pa.Table:
        return repeated_in_shard(group, length)

    flagged = cuts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(search, "anchor bigint, body bigint, repeated binary")
    flagged = written(flagged.toDF("flagged_anchor", "flagged_body", "repeated"), "repeated-strings")
    places = found.join(flagged, (F.col("anchor") == F.col("flagged_anchor")) & (F.col("body") == F.col("flagged_body")))
    places = written(places.groupBy(F.col("doc").alias("repeated_doc")).agg(F.collect_list(F.struct("start", "strings", "repeated")).alias("places")), "repeated-places")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.text_chunks(batch.column("text")):
                part = batch.slice(first, last - first)
                yield _without_places(part.column("doc_id"), data, offsets, part.column("places").to_pylist(), length)

    joined = rows.join(places, F.col("doc_id") == F.col("repeated_doc"), "left").select("doc_id", "text", "places")
    return joined.mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _without_places(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, places: list, length: int) -> pa.RecordBatch:
    """Cut the repeated strings out of each text."""
    removed, spans, kept = [], [], []
    for i, own in enumerate(places):
        text = data[offsets[i] : offsets[i + 1]]
        cover = np.zeros(len(text) + 1, dtype=np.int64)
        for place in own or ():
            bits = np.unpackbits(np.frombuffer(place["repeated"], np.uint8), count=place["strings"])
            at = np.flatnonzero(bits) + place["start"]
            at = at[at + length <= len(text)]
            cover[at] += 1
            cover[at + length] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        removed.append(int(gone.sum()))
        spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        kept.append(text[~gone].tobytes())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    )


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document in no 400-byte string that occurs twice in the corpus, as counts and a digest."""
    cleaned = remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
