"""Near-duplicate texts by MinHash: circulant signatures, banding and exact verification.

A text is the set of its word shingles.  All coordinates of its signature come
from two permutations of the hash space: the first places the shingles on a
circle, and the second, shifted by one place for each coordinate, ranks them.
Texts that agree in a whole band of coordinates are candidates, and a candidate
pair is a link only if the Jaccard similarity of the full sets is high enough.

A band value shared by many texts does not expand into all pairs.  Its texts
are first compared with one of them.  Only if the rest then still belongs to
several components are the texts outside the largest one compared with the
others, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text as tx
from tarmac.llm.components import connected_components
from tarmac.llm.tables import slot_counts, written

BANDS, ROWS = 25, 5  # a pair at a similarity of 0.8 shares no band once in 20,000
BLOCK_TEXTS = 256  # texts compared with each other in one group; larger band values are split into pairs of blocks
INVOLVED_SLOTS = 1 << 20

_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    Words are compared with A-Z lowered.  A text with fewer than ``length``
    words has its whole word sequence as its only shingle, one without words none.
    """
    hashes, bounds, _ = counted_shingle_sets(data, offsets, length)
    return hashes, bounds


def counted_shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``shingle_sets``, and the number of words of each text."""
    data = tx.LOWER[data]
    starts, ends, first = tx.words(data, offsets)
    sums = tx.prefix_hashes(tx.word_hashes(data, starts, ends))
    counts = np.diff(first)
    sizes = np.minimum(counts, length)
    shingles = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    at = tx.ranges(first[:-1], shingles)
    hashes = tx.range_hashes(sums, at, at + sizes[owner])
    hashes = hashes[tx.order_within(owner, hashes)]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1)), counts


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of each non-empty set, one row per coordinate."""
    places = (hashes >> np.uint64(32)).astype(np.uint32)  # first permutation: the hash itself
    result = np.empty((coordinates, len(starts)), dtype=np.uint32)
    ranks, shifted = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.subtract(places, np.uint32(k), out=ranks)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):  # second permutation: a 32-bit finaliser
            np.right_shift(ranks, np.uint32(shift), out=shifted)
            np.bitwise_xor(ranks, shifted, out=ranks)
            np.multiply(ranks, np.uint32(factor), out=ranks)
        np.right_shift(ranks, np.uint32(16), out=shifted)
        np.bitwise_xor(ranks, shifted, out=ranks)
        np.minimum.reduceat(ranks, starts, out=result[k])
    return result


def _sketch(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tx.text_chunks(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, length)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                checks = np.zeros((2, len(sizes)), dtype=np.uint64)
                bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
                if len(filled):
                    checks[0, filled] = np.add.reduceat(hashes, bounds[filled])
                    checks[1, filled] = np.add.reduceat(tx.mix(hashes), bounds[filled])
                    rows = signatures(hashes, bounds[filled], BANDS * ROWS).astype(np.uint64).reshape(BANDS, ROWS, -1)
                    for band in range(BANDS):
                        value = np.full(len(filled), band + 1, dtype=np.uint64)
                        for row in rows[band]:
                            value = tx.mix(value * np.uint64(tx.BASE) + row)
                        bands[:, band] = value
                offsets_of = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(first, last - first),
                        "n_shingles": sizes.astype(np.int64),
                        "set_a": checks[0].view(np.int64),
                        "set_b": checks[1].view(np.int64),
                        "bands": pa.ListArray.from_arrays(pa.array(offsets_of), pa.array(bands.ravel().view(np.int64))),
                    }
                )

    return sketch


def _packed_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(text_id, packed) of the texts with one of ``ids``, compressed since they are shuffled several times.

    A table of slots, fixed in size, first sets aside most texts that are not
    asked for; the join after it is exact.
    """
    ids = written(ids.distinct().toDF("involved"), "involved-texts")
    asked = slot_counts(ids.select(F.xxhash64("involved")), INVOLVED_SLOTS) > 0
    shift = 65 - INVOLVED_SLOTS.bit_length()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            slots = batch.column("slot").to_numpy().view(np.uint64) >> np.uint64(shift)
            batch = batch.filter(pa.array(asked[slots.astype(np.int64)]))
            packed = [packer.compress(t.as_buffer()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["text_id", "packed"])

    hashed = texts.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("slot"))
    packed = hashed.mapInArrow(pack, "text_id bigint, packed binary")
    return written(packed.join(ids, F.col("text_id") == F.col("involved"), "left_semi"), "packed-texts")


def _verify(length: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            packed = list(zip(batch.column("centre_packed").to_pylist(), batch.column("packed").to_pylist()))
            linked = np.zeros(len(batch), dtype=bool)
            first = 0
            while first < len(packed):
                places: dict[bytes, int] = {}  # of the texts at hand, which rows with one centre share
                texts: list[bytes] = []
                pairs, size = [], 0
                while first + len(pairs) < len(packed) and size < tx.CHUNK_BYTES:
                    pair = packed[first + len(pairs)]
                    for text in pair:
                        if text not in places:
                            places[text] = len(texts)
                            texts.append(unpacker.decompress(text))
                        size += len(texts[places[text]])
                    pairs.append([places[text] for text in pair])
                linked[first : first + len(pairs)] = similar_pairs(texts, np.array(pairs), length, percent)
                first += len(pairs)
            yield pa.RecordBatch.from_arrays([batch.column("centre").filter(pa.array(linked)), batch.column("doc").filter(pa.array(linked))], names=["centre", "doc"])

    return verify


def joined_sets(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of separate texts."""
    return shingle_sets(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]), length)


def similar_pairs(texts: list[bytes], pairs: np.ndarray, length: int, percent: int) -> np.ndarray:
    """Whether the full shingle sets of each pair of places in ``texts`` are similar enough."""
    hashes, bounds = joined_sets(texts, length)
    sizes = np.diff(bounds)[pairs]
    owner = np.repeat(np.arange(len(pairs)), sizes.sum(axis=1))
    values = hashes[tx.ranges(bounds[pairs.ravel()], sizes.ravel())]
    values = values[tx.order_within(owner, values)]
    twice = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
    shared = np.bincount(owner[1:][twice], minlength=len(pairs))
    return 100 * shared >= percent * (sizes.sum(axis=1) - shared)


def link_near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept.

    Texts are linked if ``100 * shared >= percent * all`` holds for their
    shingles; ``component_id`` is the smallest id reachable through links, and
    ``kept`` marks the row that has it.  Texts that are null or without words
    have no shingles and link with nothing, as do rows without an id.  Rows that
    share an id count as one document.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = written(texts.mapInArrow(_sketch(shingle_words), _SKETCH), "text-sketches")
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    sets = written(sets, "text-sets")
    firsts = sets.select("first_id", F.col("set_a").alias("own_a"), F.col("set_b").alias("own_b"))
    distinct = sketches.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("set_a") == F.col("own_a")) & (F.col("set_b") == F.col("own_b")), "left_semi")
    entries = distinct.select(F.explode("bands").alias("band"), F.col("doc_id").alias("doc"), F.col("n_shingles").cast("int").alias("size"))
    components = connected_components(verified_links(entries, texts, shingle_words, percent)).withColumnRenamed("id", "linked")
    classes = (
        sets.join(components, F.col("first_id") == F.col("linked"), "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select(F.col("set_a").alias("class_a"), F.col("set_b").alias("class_b"), F.coalesce("component", "first_id").alias("component"))
    )
    classes = written(classes, "text-classes")
    in_class = (F.col("set_a") == F.col("class_a")) & (F.col("set_b") == F.col("class_b")) & F.col("doc_id").isNotNull()
    component = F.coalesce("component", "doc_id")
    return sketches.join(classes, in_class, "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def verified_links(entries: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links that connect all texts that share a band value and are similar enough.

    ``entries`` has (band, doc, size), ``texts`` (doc_id, text); ``size`` is the
    number of the text's shingles of ``length`` words.
    """
    centres = written(entries.groupBy("band").agg(F.min("doc").alias("centre"), F.max("doc").alias("last"), F.min_by("size", "doc").alias("centre_size")).where("centre < last"), "band-centres")
    shared = written(entries.join(centres.select(F.col("band").alias("centre_band"), "centre", "centre_size"), F.col("band") == F.col("centre_band")).drop("centre_band").distinct(), "shared-bands")
    packed = _packed_texts(texts, shared.select("doc"))

    def links(pairs: DataFrame) -> DataFrame:
        smaller, larger = F.least("size", "centre_size"), F.greatest("size", "centre_size")
        close = 100 * smaller.cast("long") >= percent * larger.cast("long")
        chosen = pairs.where((F.col("doc") != F.col("centre")) & close).select("centre", "doc").distinct()
        with_text = chosen.join(packed, F.col("doc") == F.col("text_id")).select("centre", "doc", "packed")
        centre_texts = packed.select("text_id", F.col("packed").alias("centre_packed"))
        return written(with_text.join(centre_texts, F.col("centre") == F.col("text_id")).drop("text_id").mapInArrow(_verify(length, percent), "centre bigint, doc bigint"), "text-links")

    found = links(shared)
    components = connected_components(found).withColumnRenamed("id", "linked")
    # The centres have been compared with all texts of their band values, so only the others are left.
    others = shared.where("doc != centre").join(components, F.col("doc") == F.col("linked"), "left")
    labelled = others.select("band", "doc", F.coalesce("component", "doc").alias("component"))
    labelled = written(labelled, "labelled-bands")
    return found.union(_links_between_components(labelled, packed, length, percent))


def _links_between_components(labelled: DataFrame, packed: DataFrame, length: int, percent: int) -> DataFrame:
    """Links that still join different components, for band values that hold several."""
    members = F.bit_xor(F.xxhash64("doc")).alias("members")
    bands = labelled.groupBy("band").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("*").alias("texts"), members)
    # Band values with the same texts are compared once.
    bands = bands.where("lowest < highest").groupBy("members", "texts").agg(F.min("band").alias("open_band"))
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    bands = written(bands.select("open_band", blocks.alias("blocks")), "open-bands")
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = (
        labelled.join(bands, F.col("band") == F.col("open_band"))
        .select("band", "doc", "component", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("band", "doc", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    with_text = dealt.join(packed, F.col("doc") == F.col("text_id")).select("band", "low", "high", "doc", "component", "packed")

    def link(group: pa.Table) -> pa.Table:
        return link_components(group, length, percent)

    return written(with_text.groupBy("band", "low", "high").applyInArrow(link, "centre bigint, doc bigint"), "component-links")


def link_components(group: pa.Table, length: int, percent: int) -> pa.Table:
    """Links that join the components of a bounded group, one for each two that meet.

    Every text outside the most frequent component is compared with all others
    at once, by marking its shingles in the group's shingle list.
    """
    docs, component = group.column("doc").to_numpy(), group.column("component").to_numpy().copy()
    names, counts = np.unique(component, return_counts=True)
    centres = np.flatnonzero(component != names[counts.argmax()])
    one, two = [docs[:0]], [docs[:0]]
    if len(centres):
        unpacker = zstandard.ZstdDecompressor()
        hashes, bounds = joined_sets([unpacker.decompress(p) for p in group.column("packed").to_pylist()], length)
        distinct, codes = np.unique(hashes, return_inverse=True)
        sizes, marked = np.diff(bounds), np.zeros(len(distinct), dtype=np.int32)
    for i in centres:
        apart = component != component[i]
        if not apart.any():
            break
        own = codes[bounds[i] : bounds[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], bounds[:-1])
        marked[own] = 0
        similar = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & apart)
        met, which = np.unique(component[similar], return_index=True)
        one.append(np.full(len(which), docs[i]))
        two.append(docs[similar[which]])
        component[np.isin(component, met)] = component[i]
    return pa.table({"centre": np.concatenate(one), "doc": np.concatenate(two)})


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles at a similarity of 0.8."""
    return link_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
