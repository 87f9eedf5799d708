r"""Byte-level BPE encoding and decoding with a public tokenizer file.

Texts are split into pieces as by the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+|
?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.  The distinct pieces of an Arrow
batch are encoded together: an index maps every mergeable pair to all its
positions in them, merges are applied in ascending rank to all positions of
their pair at once, and each merge updates the positions of the pairs it makes.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tarmac.llm import text as tx

BATCH_BYTES = 1 << 20  # texts encoded together; their distinct pieces share one pair index
DECODED_TOKENS = 1 << 18

SPACE, LETTER, NUMBER, OTHER = 1, 2, 3, 4
KINDS = ((SPACE, regex.compile(r"\s")), (LETTER, regex.compile(r"\p{L}")), (NUMBER, regex.compile(r"\p{N}")), (OTHER, regex.compile(r"(?s).")))
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")  # what makes a piece of its own after an apostrophe

_kinds = np.zeros(0x110000, dtype=np.uint8)  # kind of each code point seen so far


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the pieces that texts split into; every text begins a piece."""
    points, leads = tx.code_points(data)
    for point in np.unique(points[_kinds[points] == 0]):
        _kinds[point] = next(kind for kind, pattern in KINDS if pattern.match(chr(point) if not 0xD800 <= point < 0xE000 else "?"))
    size = len(points)
    kind = _kinds[points]
    heads = np.zeros(size + 1, dtype=bool)
    heads[np.searchsorted(leads, offsets)] = True
    last = heads[1:]  # the last character of each text
    heads = heads[:-1]
    before = np.concatenate([[0], kind[:-1]]).astype(np.uint8)
    before[heads] = 0
    blank = kind == SPACE
    # The last blank before other characters stands alone or, if a plain space, begins their piece.
    final = blank & ~last & ~np.concatenate([blank[1:], [False]])
    joining = final & (points == 0x20)
    after_joining = np.concatenate([[False], joining[:-1]])
    starts = heads | final | ((kind != before) & ~after_joining)
    quotes = np.flatnonzero((points == 0x27) & starts)
    padded = np.concatenate([np.where(heads, -points - 1, points), [-1, -1]])  # a new text's first letter is no suffix
    for suffix in SUFFIXES:
        at = quotes[np.all([padded[np.minimum(quotes + 1 + k, size)] == ord(c) for k, c in enumerate(suffix)], axis=0)]
        starts[at + 1] = False
        after = at + 1 + len(suffix)
        starts[after[after < size]] = True
        quotes = np.setdiff1d(quotes, at, assume_unique=True)
    return leads[starts]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """Merge rules and token bytes of a byte-level BPE tokenizer file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, added = spec["model"]["vocab"], spec["added_tokens"]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} has added tokens that match by their surroundings")
        letters = byte_letters()
        codes = {letter: byte for byte, letter in letters.items()}
        tokens = vocab | {t["content"]: t["id"] for t in added}
        self.size = max(tokens.values()) + 1
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = self.left * self.size + self.right
        self.rank_order = np.argsort(keys)
        self.sorted_keys = np.append(keys[self.rank_order], np.iinfo(np.int64).max)
        contents = [b""] * self.size
        for token, i in tokens.items():
            contents[i] = bytes(codes[c] for c in token) if all(c in codes for c in token) else token.encode()
        self.token_data = np.frombuffer(b"".join(contents), dtype=np.uint8)
        self.token_sizes = np.array([len(c) for c in contents], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.added = {t["content"].encode(): t["id"] for t in added}
        by_length = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(b"|".join(map(regex.escape, by_length))) if by_length else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of token ids; -1 if no rule joins them."""
        keys = left * self.size + right
        at = np.searchsorted(self.sorted_keys, keys)
        return np.where(self.sorted_keys[at] == keys, self.rank_order[np.minimum(at, len(self.rank_order) - 1)], -1)

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in order, and their number in each piece."""
        tokens = self.byte_ids[data]
        size = len(tokens)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[offsets[1:] - 1] = -1
        before[offsets[:-1]] = -1
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(lefts: np.ndarray) -> None:
            """Enter the pairs that begin at these positions."""
            found = self.ranks(tokens[lefts], tokens[after[lefts]])
            lefts, found = lefts[found >= 0], found[found >= 0]
            if not len(found):
                return
            order = np.argsort(found, kind="stable")
            lefts, found = lefts[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(found)]
            for rank, start, end in zip(found[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(lefts[start:end])

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(positions.pop(rank)))
            at = at[np.concatenate([[True], at[1:] != at[:-1]])]
            left, right = self.left[rank], self.right[rank]
            following = after[at]
            there = (tokens[at] == left) & (following >= 0)
            there &= tokens[following] == right
            at = at[there]
            if left == right:
                at = every_other(at, after)
            if not len(at):
                continue
            gone = after[at]
            tokens[at], tokens[gone] = self.merged[rank], -1
            next_at = after[gone]
            after[at] = next_at
            inner = next_at >= 0
            before[next_at[inner]] = at[inner]
            previous = before[at]
            fresh = previous >= 0
            fresh[1:] &= (previous[1:] != at[:-1]) | ~inner[:-1]
            index(np.concatenate([previous[fresh], at[inner]]))
        kept = np.flatnonzero(tokens >= 0)
        return tokens[kept].astype(np.int32), np.diff(np.searchsorted(kept, offsets))


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs in a run of equal tokens, the first, third and so on."""
    if len(at) < 2:
        return at
    heads = np.concatenate([[True], after[at[:-1]] != at[1:]])
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(heads, place, 0))) % 2 == 0]


def encode_column(column: pa.Array, vocabulary: BytePairVocabulary) -> pa.Array:
    """Token ids of each text; pieces count as equal if their 64-bit hashes are."""
    starts, hashes, sizes, special, data, done = [], [], [], [], [], 0
    text_pieces = [np.zeros(1, dtype=np.int64)]
    for first, last, part, offsets in tx.text_chunks(column):
        found = list(vocabulary.added_pattern.finditer(part.tobytes())) if vocabulary.added_pattern else []
        found = [m for m in found if np.searchsorted(offsets, m.start(), "right") == np.searchsorted(offsets, m.end(), "left")]
        edges = np.unique(np.concatenate([offsets, [e for m in found for e in m.span()]]).astype(np.int64))
        begins = piece_starts(part, edges)
        for m in found:
            begins = begins[(begins <= m.start()) | (begins >= m.end())]
        starts.append(begins + done)
        ends = np.append(begins[1:], len(part)) if len(begins) else begins
        sizes.append(ends - begins)
        hashes.append(tx.word_hashes(part, begins, ends))
        marks = np.full(len(begins), -1, dtype=np.int64)
        marks[np.searchsorted(begins, [m.start() for m in found])] = [vocabulary.added[m.group()] for m in found]
        special.append(marks)
        text_pieces.append(np.searchsorted(begins, offsets[1:]) + sum(map(len, starts[:-1])))
        data.append(part)
        done += len(part)
    if not done:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(column) + 1, np.int32)), pa.array([], pa.int32()))
    starts, sizes, special, data = map(np.concatenate, (starts, sizes, special, data))
    coded = pa.array(np.where(special >= 0, special.astype(np.uint64), np.concatenate(hashes))).dictionary_encode()
    place = coded.indices.to_numpy().astype(np.int64)
    example = np.zeros(len(coded.dictionary), dtype=np.int64)
    example[place] = np.arange(len(place))
    lengths = sizes[example]
    bytes_of = data[tx.ranges(starts[example], lengths)]
    ids, counts = vocabulary.encode_pieces(bytes_of, np.concatenate([[0], np.cumsum(lengths)]))
    ids, firsts = np.concatenate([ids, np.arange(vocabulary.size, dtype=np.int32)]), np.cumsum(counts) - counts
    marked = special >= 0
    firsts, counts = firsts[place], counts[place]
    firsts[marked], counts[marked] = len(ids) - vocabulary.size + special[marked], 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(ends[np.concatenate(text_pieces)], pa.int32()), pa.array(ids[tx.ranges(firsts, counts)]))


def decode_ids(column: pa.Array, vocabulary: BytePairVocabulary) -> pa.Array:
    """Texts of lists of token ids; ids outside the vocabulary are skipped, broken UTF-8 becomes U+FFFD."""
    offsets = column.offsets.to_numpy()
    ids = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]].astype(np.int64)
    known = (ids >= 0) & (ids < vocabulary.size)
    sizes = np.where(known, vocabulary.token_sizes[np.where(known, ids, 0)], 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = vocabulary.token_data[tx.ranges(vocabulary.token_starts[np.where(known, ids, 0)], sizes)]
    bounds = ends[offsets - offsets[0]]
    try:
        texts = tx.strings(data, bounds)
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())


def with_token_ids(
    docs: DataFrame, encode: Callable[[pa.Array], pa.Array], decode: Callable[[pa.Array], pa.Array], text_column: str, ids_column: str, decoded_column: str | None
) -> DataFrame:
    """``docs`` with the token ids of each text and, if asked for, the text that they decode to.

    Both come from one pass, so that a task needs one Python process and each
    text travels to it once.  New columns replace those of their names.
    """
    names = [c for c in docs.columns if c not in (ids_column, decoded_column)]
    taken = text_column not in names  # the text itself is replaced
    kept = docs.select(*[F.col(f"`{c}`") for c in names], *([F.col(f"`{text_column}`").alias("_encoded_text")] if taken else []))
    position = len(names) if taken else names.index(text_column)
    added = [StructField(ids_column, ArrayType(IntegerType()))] + ([StructField(decoded_column, StringType())] if decoded_column else [])
    schema = StructType([*kept.schema.fields[: len(names)], *added])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _ in tx.text_chunks(batch.column(position), BATCH_BYTES):
                part = batch.slice(first, last - first)
                ids = encode(part.column(position))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], ids, *([decode(ids)] if decoded_column else [])], names=schema.names)

    return kept.mapInArrow(encoded, schema)


def encode_texts(docs: DataFrame, tokenizer_path: str, *, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """Add the token ids of each text as an array; null and empty texts get an empty one.

    Special tokens that stand in a text are encoded as such; none are added.
    ``tokenizer_path`` is read on Spark's driver and travels with the tasks.
    ``decoded_column``, if given, gets the text that the ids decode to.  Both
    columns replace those of their names.
    """
    vocabulary = BytePairVocabulary(tokenizer_path)
    return with_token_ids(docs, lambda texts: encode_column(texts, vocabulary), lambda ids: decode_ids(ids, vocabulary), text_column, ids_column, decoded_column)


def decode_texts(encoded: DataFrame, tokenizer_path: str, *, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids; a null array gives an empty text."""
    vocabulary = BytePairVocabulary(tokenizer_path)
    names = [c for c in encoded.columns if c != text_column]
    ids = F.coalesce(F.col(f"`{ids_column}`"), F.array().cast("array<int>"))
    kept = encoded.select(*[F.col(f"`{c}`") for c in names], ids.alias("_decoded_ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.columns[-1].offsets.to_numpy())
            first, total = 0, np.cumsum(lengths)
            while first < len(batch):
                done = total[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(total, done + DECODED_TOKENS, side="right")))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decode_ids(part.columns[-1], vocabulary)], names=[*names, text_column])
                first = last

    return kept.mapInArrow(decode, StructType([*kept.schema.fields[:-1], StructField(text_column, StringType())]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path, decoded_column="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
