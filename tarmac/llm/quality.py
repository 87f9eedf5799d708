"""Quality classifier: averaged embeddings of hashed words and character n-grams, with a softmax output.

A text is the mean of the learned vectors of its words and of its byte n-grams,
each hashed to one of ``BUCKETS`` slots; a word that repeats the one before it
counts as one common word, "repeated".  The model is fitted by stochastic
gradient descent on a bounded sample of labelled texts; scoring covers every
text whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm import text as tx
from tarmac.llm.tables import in_fold

BUCKETS = 1 << 18
NGRAMS = (3, 5)
ACCEPTED_SCORE = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all words, then of all n-grams of each length, with their number in each text."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    sums = tx.prefix_hashes(tx.BYTE_CODES[data])
    starts, ends, first = tx.words(data, offsets)
    hashes = tx.range_hashes(sums, starts, ends)
    repeated = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    hashes[np.setdiff1d(repeated, first)] = 0
    yield (hashes >> shift).astype(np.int64), np.diff(first)
    for n in NGRAMS:
        at, counts = tx.windows(offsets, n)
        yield (tx.mix(tx.range_hashes(sums, at, at + n) + np.uint64(n)) >> shift).astype(np.int64), counts


@dataclass
class QualityModel:
    """Log-odds of good quality: ``bias`` plus the mean of ``weights`` over a text's features.

    ``weights`` is the embedding table already multiplied by the output layer,
    which is exact because both the mean and the output layer are linear.
    """

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        result = np.zeros(len(column))
        for first, last, data, offsets in tx.text_chunks(column):
            total, number = np.zeros(last - first), np.zeros(last - first)
            for slots, counts in features(data, offsets):
                owner = np.repeat(np.arange(last - first), counts)
                total += np.bincount(owner, weights=self.weights[slots], minlength=last - first)
                number += counts
            result[first:last] = self.bias + total / np.maximum(number, 1)
        return 1 / (1 + np.exp(-np.clip(result, -500, 500)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct feature slots of each text with their share of its features."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for first, last, data, offsets in tx.text_chunks(batch.column("text")):
            parts = [(slots, np.concatenate([[0], np.cumsum(counts)])) for slots, counts in features(data, offsets)]
            slots, shares = [], []
            for i in range(last - first):
                own, counts = np.unique(np.concatenate([s[b[i] : b[i + 1]] for s, b in parts]), return_counts=True)
                slots.append(own.astype(np.int32))
                shares.append((counts / max(counts.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_pydict(
                {"label": pa.array(labels[first:last], pa.int32()), "slots": pa.array(slots, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))}
            )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = 2500,
    dimensions: int = 8,
    epochs: int = 5,
    rate: float = 0.5,
    seed: int = 7,
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled texts, drawn by the hash of their ids.

    The bound limits what reaches the driver, where the model is fitted; it
    does not limit scoring.  Rows without an id, text or 0/1 label are not
    used.  Without any usable row every text scores 0.5.
    """
    drawn = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    rows = (
        texts.join(F.broadcast(drawn), "id")  # at most max_rows rows
        .mapInArrow(_feature_rows, "label int, slots array<int>, shares array<float>")
        .toArrow()
    )
    target = rows.column("label").to_numpy()
    slots = [np.asarray(x.values) for x in rows.column("slots")]
    shares = [np.asarray(x.values) for x in rows.column("shares")]
    used = sorted((i for i in range(len(target)) if len(slots[i])), key=lambda i: (target[i], slots[i].tobytes(), shares[i].tobytes()))
    if not used:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return _descend(target, slots, shares, used, dimensions, epochs, rate, np.random.default_rng(seed))


def _descend(target, slots, shares, used, dimensions, epochs, rate, random) -> QualityModel:
    """Stochastic gradient descent on the softmax cross-entropy, one text at a time."""
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    output[:, 1] = random.uniform(-1, 1, dimensions)
    steps, done = epochs * len(used), 0
    for _ in range(epochs):
        for i in random.permutation(used):
            step = rate * (1 - done / steps)
            done += 1
            mean = shares[i] @ vectors[slots[i]]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            pull = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * error
            # A slot's share of one text is tiny; its own rate follows the text's number of slots.
            vectors[slots[i]] -= step * len(slots[i]) ** 0.5 * np.outer(shares[i], pull)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, *, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """Add the probability of good quality, 0 to 1; null and empty texts get the model's prior.

    All columns are kept; ``score_column`` replaces a column of that name.
    """
    names = [c for c in docs.columns if c != score_column]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    position = names.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(model.scores(batch.column(position)))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*names, score_column])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(score_column, DoubleType())]))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold("doc_id"))
    scored = score_quality(docs, fit_quality(docs, labels), score_column="score")
    return scored.select(
        "doc_id",
        in_fold("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
