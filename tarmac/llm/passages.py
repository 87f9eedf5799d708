"""Remove passages that an earlier document already has, word for word.

Every document is cut into blocks of half a window without overlap, and these
are indexed.  All rolling half windows of all documents probe the index: a
repeated window always covers a whole block of the document it repeats.  Around
the hits, runs are extended by comparing whole windows, which finds the maximal
repeats.  Hashes travel in compact lists by hash range, so that no document or
passage, however common, expands into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text as tx
from tarmac.llm.tables import written

RANGE_BYTES = 16 << 20  # text whose hashes share one range

_LISTS = "part int, docs binary, hashes binary, places binary"


def by_hash_range(ids: np.ndarray, hashes: np.ndarray, places: np.ndarray, parts: int, kept: type = np.uint64) -> pa.RecordBatch:
    """One row of lists for each hash range.  ``kept`` is the type of the listed hashes; a smaller one keeps their low bits."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    slices = [order[a:b] for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_pydict(
        {"part": pa.array(names, pa.int32()), "docs": [ids[s].tobytes() for s in slices], "hashes": [hashes[s].astype(kept).tobytes() for s in slices], "places": [places[s].tobytes() for s in slices]},
        pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("hashes", pa.binary()), ("places", pa.binary())]),
    )


def joined_lists(group: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group.column(column).to_pylist()), dtype=kind)


def _by_document(docs: np.ndarray, places: np.ndarray) -> pa.Table:
    """(doc, places) with the places of each document as bytes."""
    order = np.argsort(docs, kind="stable")
    names, starts = np.unique(docs[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    return pa.table({"doc": names.astype(np.int64), "places": pa.array([places[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _grams(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, their text, their first word's place in it, and where texts' words begin."""
    starts, ends, first = tx.words(data, offsets)
    sums = tx.prefix_hashes(tx.word_hashes(data, starts, ends))
    at, counts = tx.windows(first, length)
    owner = np.repeat(np.arange(len(counts)), counts)
    return tx.range_hashes(sums, at, at + length), owner, at - first[owner], first


def repeated_windows(docs: DataFrame, *, window_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, places): first words of the windows that also stand in a document with a smaller id.

    ``places`` holds lists of 32-bit word numbers, counted from 0, as bytes.
    Rows without an id take no part; rows that share one count as one document.
    """
    half = window_words // 2
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    parts = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rolling half windows; the lowest bit of a place marks the document's own blocks."""
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for first, last, data, offsets in tx.text_chunks(batch.column("text")):
                hashes, owner, place, _ = _grams(data, offsets, half)
                yield by_hash_range(ids[first:last][owner], hashes, (place.astype(np.uint32) << 1) | (place % half == 0), parts)

    def match(group: pa.Table) -> pa.Table:
        """Half windows that are a block of one document and stand in another as well."""
        ids, hashes, places = joined_lists(group, "docs", np.int64), joined_lists(group, "hashes", np.uint64), joined_lists(group, "places", np.uint32)
        order = np.argsort(hashes)
        heads = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        ids, places = ids[order], places[order]
        hit = (np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads)) & (np.maximum.reduceat(places & 1, heads) == 1)
        hit = np.repeat(hit, np.diff(np.append(heads, len(ids))))
        return _by_document(ids[hit], places[hit] >> 1)

    hits = written(texts.mapInArrow(probe, _LISTS).groupBy("part").applyInArrow(match, "doc bigint, places binary"), "passage-hits")
    per_document = written(hits.groupBy(F.col("doc").alias("hit_doc")).agg(F.collect_list("places").alias("hits")), "passage-hits")
    parts_with_hits = max(1, -(-parts * per_document.count() // max(texts.count(), 1)))  # fewer texts need fewer hash ranges

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole windows that cover a hit."""
        for batch in batches:
            ids, lists = batch.column("doc").to_numpy(), batch.column("hits").to_pylist()
            for first, last, data, offsets in tx.text_chunks(batch.column("text")):
                hashes, owner, place, heads = _grams(data, offsets, window_words)
                seen = np.zeros(heads[-1] + 1, dtype=np.int32)
                for i, own in enumerate(lists[first:last]):
                    at = np.frombuffer(b"".join(own), np.uint32) + heads[i]
                    seen[at[at < heads[i + 1]] + 1] = 1
                seen = np.cumsum(seen)
                start = heads[owner] + place
                near = np.flatnonzero(seen[start + window_words - half + 1] > seen[start])
                yield by_hash_range(ids[first:last][owner[near]], hashes[near], place[near].astype(np.uint32), parts_with_hits)

    def later(group: pa.Table) -> pa.Table:
        """Windows of all but the first document that has them."""
        ids, hashes, places = joined_lists(group, "docs", np.int64), joined_lists(group, "hashes", np.uint64), joined_lists(group, "places", np.uint32)
        order = np.argsort(hashes)
        heads = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else np.zeros(0, np.int64)
        ids, places = ids[order], places[order]
        again = ids > np.repeat(np.minimum.reduceat(ids, heads) if len(heads) else ids, np.diff(np.append(heads, len(ids))))
        return _by_document(ids[again], places[again])

    with_hits = texts.join(per_document, F.col("doc") == F.col("hit_doc")).select("doc", "text", "hits")
    return with_hits.mapInArrow(extend, _LISTS).groupBy("part").applyInArrow(later, "doc bigint, places binary")


def remove_repeated_passages(docs: DataFrame, *, window_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_removed and text, the other words joined by single spaces.

    A word goes if a window of ``window_words`` words around it also stands in a
    document with a smaller id.  Null texts have no words and an empty text.
    """
    windows = repeated_windows(docs, window_words=window_words, id_column=id_column, text_column=text_column)
    windows = written(windows.groupBy(F.col("doc").alias("repeated_doc")).agg(F.collect_list("places").alias("places")), "repeated-windows")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places").to_pylist()
            for first, last, data, offsets in tx.text_chunks(batch.column("text")):
                starts, ends, heads = tx.words(data, offsets)
                cover = np.zeros(len(starts) + 1, dtype=np.int64)
                for i, own in enumerate(lists[first:last]):
                    if own:
                        at = np.frombuffer(b"".join(own), np.uint32) + heads[i]
                        at = at[at + window_words <= heads[i + 1]]
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + window_words, -1)
                gone = np.cumsum(cover)[:-1] > 0
                removed = np.concatenate([[0], np.cumsum(gone)])[heads]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(heads)), pa.array(np.diff(removed)), join_words(data, starts, ends, heads, ~gone)], names=["doc_id", "n_words", "n_removed", "text"]
                )

    return rows.join(windows, F.col("doc_id") == F.col("repeated_doc"), "left").select("doc_id", "text", "places").mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    counts = np.concatenate([[0], np.cumsum(kept)])[first]
    starts, sizes = starts[kept], (ends - starts)[kept] + 1  # each with the byte after it, which becomes the space
    padded = np.append(data, np.uint8(0x20))
    joined = padded[tx.ranges(starts, sizes)]
    after = np.cumsum(sizes)
    joined[after - 1] = 0x20
    final = counts[1:][counts[1:] > counts[:-1]] - 1
    dropped = np.ones(len(joined), dtype=bool)
    dropped[after[final] - 1] = False  # no space after a text's last word
    bounds = np.concatenate([[0], after])[counts] - np.concatenate([[0], np.cumsum(counts[1:] > counts[:-1])])
    return tx.strings(joined[dropped], bounds)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in no 50-word passage of an earlier one, as counts and a digest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
