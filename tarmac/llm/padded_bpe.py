"""Byte-level BPE encoding and decoding with a public rank file.

The distinct pieces of a batch of texts are dealt to buckets by length.  Each
bucket is a padded matrix with a piece in every row, and a round merges the
leftmost pair of lowest rank in all rows at once.  Every row then has one token
less, so the matrix loses a column; rows without a pair to merge leave it.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text as tx
from tarmac.llm.bpe import decode_ids, piece_starts, with_token_ids

WIDEST = 512  # longer pieces are merged one by one
NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Hash table from pairs of token ids to merge ranks, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        bits = max(2 * len(keys), 2).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + len(keys), -1, dtype=np.int64)
        self.ranks = np.full(len(self.keys), NO_PAIR, dtype=np.int32)
        self.probes = 0
        waiting, at = np.arange(len(keys)), self.slots(keys)
        while len(waiting):  # whoever finds its slot taken tries the next one
            free = np.flatnonzero(self.keys[at] < 0)
            slots, which = np.unique(at[free], return_index=True)
            placed = free[which]
            self.keys[slots], self.ranks[slots] = keys[waiting[placed]], ranks[waiting[placed]]
            left = np.ones(len(waiting), dtype=bool)
            left[placed] = False
            waiting, at = waiting[left], at[left] + 1
            self.probes += 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(tx.BASE) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_PAIR`` for pairs that do not merge; negative keys are no pairs."""
        found = np.full(keys.shape, NO_PAIR, dtype=np.int32)
        left = np.flatnonzero(keys >= 0)
        at = self.slots(keys.ravel()[left])
        for _ in range(self.probes):
            there = self.keys[at]
            same = there == keys.ravel()[left]
            found.ravel()[left[same]] = self.ranks[at[same]]
            on = ~same & (there >= 0)
            left, at = left[on], at[on] + 1
            if not len(left):
                break
        return found


class RankVocabulary:
    """Tokens of a rank file: one line for each, with its bytes in base 64 and its rank, which is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.pairs = PairTable(left * self.size + right, merged.astype(np.int32))
        contents = [b""] * self.size
        for token, rank in ranks.items():
            contents[rank] = token
        self.token_data = np.frombuffer(b"".join(contents), dtype=np.uint8)
        self.token_sizes = np.array([len(c) for c in contents], dtype=np.int64)
        ends = np.cumsum(self.token_sizes)
        self.token_starts = ends - self.token_sizes
        hashes = tx.word_hashes(self.token_data, self.token_starts, ends)
        self.by_hash = np.argsort(hashes)
        self.sorted_hashes = hashes[self.by_hash]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; -1 stands for no token."""
        return self.pairs.find(np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right))

    def whole_tokens(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Id of each piece that is a token as it stands, else -1."""
        at = np.minimum(np.searchsorted(self.sorted_hashes, hashes), len(self.by_hash) - 1)
        ids = self.by_hash[at]
        return np.where((self.sorted_hashes[at] == hashes) & (self.token_sizes[ids] == sizes), ids, -1)

    def merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge all rows of a matrix whose short rows are filled up with -1 at the end."""
        result = np.full_like(tokens, -1)
        rows = np.arange(len(tokens))
        ranks = self.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = np.take_along_axis(ranks, at[:, None], 1)[:, 0] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            going = lowest < NO_PAIR
            result[rows[~going], : tokens.shape[1]] = tokens[~going]
            rows, tokens, ranks, at, lowest = rows[going], tokens[going], ranks[going], at[going], lowest[going]
            if not len(rows):
                break
            each = np.arange(len(rows))
            tokens[each, at] = lowest
            place = np.arange(tokens.shape[1])
            tokens = tokens[place != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[place[:-1] != at[:, None]].reshape(len(rows), -1)
            for first in (at - 1, at):  # the pairs that the new token is part of
                own = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
                ranks[own, first[own]] = self.ranks(tokens[own, first[own]], tokens[own, first[own] + 1])
        return result

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one long piece; a round merges every pair of the lowest rank, from the left.

        If a merge makes a pair of still lower rank, that one comes before the
        other merges, so only the leftmost is done in such a round.
        """
        ranks = self.ranks(tokens[:-1], tokens[1:])
        while len(ranks) and (lowest := ranks.min()) < NO_PAIR:
            at = np.flatnonzero(ranks == lowest)
            heads = np.concatenate([[True], np.diff(at) != 1])
            order = np.arange(len(at))
            at = at[(order - np.maximum.accumulate(np.where(heads, order, 0))) % 2 == 0]
            padded = np.concatenate([[-1], tokens, [-1]])
            before = np.where(np.concatenate([[False], np.diff(at) == 2]), lowest, padded[at])
            made = np.full(len(at), lowest)
            if min(self.ranks(before, made).min(), self.ranks(made, padded[at + 3]).min()) < lowest:
                at = at[:1]
            tokens[at] = lowest
            tokens = np.delete(tokens, at + 1)
            ranks = np.delete(ranks, at)
            at = at - np.arange(len(at))
            near = np.unique(np.concatenate([at - 1, at]))
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.ranks(tokens[near], tokens[near + 1])
        return tokens

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and their number in each."""
        whole = self.whole_tokens(hashes, sizes)
        counts = np.ones(len(sizes), dtype=np.int64)
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0].astype(np.int32))]
        left = np.flatnonzero(whole < 0)
        width = 2
        while len(left):
            own, left = left[sizes[left] <= width], left[sizes[left] > width]
            if len(own):
                column = np.arange(width)
                inside = column < sizes[own][:, None]
                rows = np.where(inside, self.byte_ids[data[np.where(inside, starts[own][:, None] + column, 0)]], np.int32(-1))
                rows = self.merge_rows(rows)
                counts[own] = (rows >= 0).sum(axis=1)
                found.append((np.repeat(own, counts[own]), rows[rows >= 0]))
            if width == WIDEST:
                for piece in left:
                    ids = self.merge_long(self.byte_ids[data[starts[piece] : starts[piece] + sizes[piece]]])
                    counts[piece] = len(ids)
                    found.append((np.full(len(ids), piece), ids))
                break
            width *= 2
        owner, ids = (np.concatenate(part) for part in zip(*found))
        return ids[np.argsort(owner, kind="stable")], counts


def encode_column(column: pa.Array, vocabulary: RankVocabulary) -> pa.Array:
    """Token ids of each text; pieces count as equal if their 64-bit hashes are."""
    lists = [pa.ListArray.from_arrays(pa.array([0], pa.int32()), pa.array([], pa.int32()))]
    for _, _, data, offsets in tx.text_chunks(column):
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        coded = pa.array(tx.word_hashes(data, starts, ends)).dictionary_encode()
        place = coded.indices.to_numpy().astype(np.int64)
        example = np.zeros(len(coded.dictionary), dtype=np.int64)
        example[place] = np.arange(len(place))
        ids, counts = vocabulary.encode_pieces(data, starts[example], (ends - starts)[example], coded.dictionary.to_numpy())
        firsts = (np.cumsum(counts) - counts)[place]
        totals = np.concatenate([[0], np.cumsum(counts[place])])
        bounds = totals[np.searchsorted(starts, offsets)]
        lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[tx.ranges(firsts, counts[place])])))
    return pa.concat_arrays(lists)


def encode_texts(docs: DataFrame, ranks_path: str, *, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """Add the token ids of each text as an array; null and empty texts get an empty one.

    ``ranks_path`` is read on Spark's driver and travels with the tasks.  There
    are no special tokens.  ``decoded_column``, if given, gets the text that the
    ids decode to.  Both columns replace those of their names.
    """
    vocabulary = RankVocabulary(ranks_path)
    return with_token_ids(docs, lambda texts: encode_column(texts, vocabulary), lambda ids: decode_ids(ids, vocabulary), text_column, ids_column, decoded_column)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    The rank file is ``byte_bpe_multi_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path, decoded_column="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
