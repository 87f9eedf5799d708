"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
trigrams, and a language the sum of its training texts.  A text gets the
language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tarmac.llm import text as tx
from tarmac.llm.tables import in_fold

DIMENSIONS = 1024
UNDETERMINED = "und"
BLOCK_GRAMS = 8192  # trigrams whose vectors are held at once
BLOCK_COUNTS = 1 << 23  # most counts of trigrams held at once
TABLE_LIMIT = 1 << 23  # up to so many possible codes, a presence table replaces sorting

_lowered = np.full(0x110000, -1, dtype=np.int32)  # lower-case letter of a code point, 0 if no letter; -1: not asked yet


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of UTF-8 texts as code points, 0 for anything else, with the texts' offsets."""
    points, leads = tx.code_points(data)
    for point in np.unique(points[_lowered[points] < 0]):
        char = chr(point)
        _lowered[point] = ord(char.lower()[0]) if char.isalpha() else 0
    return _lowered[points], np.searchsorted(leads, offsets)


def compact(codes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the place of every code among them."""
    if bound > TABLE_LIMIT:
        return np.unique(codes, return_inverse=True)
    present = np.zeros(bound, dtype=bool)
    present[codes] = True
    return np.flatnonzero(present), (np.cumsum(present) - 1)[codes]


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """Random +1/-1 vectors, fixed by the code point alone."""
    blocks = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = tx.mix(points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + blocks + np.uint64(1))
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def bundles(data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, number: int) -> np.ndarray:
    """Sums of the vectors of all letter trigrams, one row for each of ``number`` owners of the texts.

    Trigrams are centred on a letter; a text's ends and non-letters count as a
    blank.  Vectors are built for a block of distinct trigrams at a time, so
    scripts with many letters take no more memory than others.
    """
    codes, bounds = letters(data, offsets)
    alphabet, ids = compact(codes, int(codes.max(initial=0)) + 1)
    if not len(alphabet) or alphabet[0] != 0:
        alphabet, ids = np.concatenate([[0], alphabet]), ids + 1
    before, after = np.concatenate([[0], ids[:-1]]), np.concatenate([ids[1:], [0]])
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = 0
    after[bounds[1:][filled] - 1] = 0
    centres, size = np.flatnonzero(ids), len(alphabet)
    keys, grams = compact((before[centres] * size + ids[centres]) * size + after[centres], size**3)
    owner = np.repeat(owners, np.diff(np.searchsorted(centres, bounds)))
    base = letter_vectors(alphabet)
    block = int(np.clip(BLOCK_COUNTS // max(number, 1), 1, BLOCK_GRAMS))
    if len(keys) > block:
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
    total = np.zeros((number, DIMENSIONS), dtype=np.float32)
    for start in range(0, len(keys), block):
        held = keys[start : start + block]
        own = slice(*np.searchsorted(grams, [start, start + block])) if len(keys) > block else slice(None)
        counts = np.bincount(owner[own] * len(held) + grams[own] - start, minlength=number * len(held)).reshape(number, len(held))
        vectors = base[held // size**2] * np.roll(base[held // size % size], 1, axis=1) * np.roll(base[held % size], 2, axis=1)
        total += counts.astype(np.float32) @ vectors.astype(np.float32)
    return total


@dataclass
class LanguageProfiles:
    """Profile vector of each language, scaled to length 1."""

    languages: list[str]
    vectors: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine of each text; ``und`` and 0 without a letter or without any profile."""
        names, scores = np.full(len(column), UNDETERMINED, dtype=object), np.zeros(len(column))
        if not self.languages:
            return names, scores
        for first, last, data, offsets in tx.text_chunks(column):
            sums = bundles(data, offsets, np.arange(last - first), last - first)
            cosines = sums @ self.vectors.T / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
            best = cosines.argmax(axis=1)
            known = sums.any(axis=1)
            names[first:last][known] = np.array(self.languages, dtype=object)[best[known]]
            scores[first:last][known] = np.clip(cosines[known, best[known]], 0, 1)
        return names, scores


def _bundle_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the texts' vectors for each language of a partition, one row per dimension."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        names, ids = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        for first, last, data, offsets in tx.text_chunks(batch.column("text")):
            present, owners = np.unique(ids[first:last], return_inverse=True)
            for k, total in zip(present, bundles(data, offsets, owners, len(present))):
                sums[names[k]] = sums.get(names[k], 0) + total.astype(np.float64)
    for name, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "dimension": np.arange(DIMENSIONS, dtype=np.int32), "value": np.rint(total).astype(np.int64)})


def fit_languages(docs: DataFrame, *, text_column: str = "text", lang_column: str = "lang") -> LanguageProfiles:
    """Profiles from all texts with a language; only one vector per language reaches the driver."""
    rows = (
        docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(_bundle_languages, "lang string, dimension int, value bigint")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    vectors = rows.column("value").to_numpy().astype(np.float64).reshape(-1, DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1)
    languages = rows.column("lang").to_pylist()[::DIMENSIONS]
    used = np.flatnonzero(lengths)
    return LanguageProfiles([languages[i] for i in used], (vectors[used] / lengths[used, None]).astype(np.float32))


def identify_language(docs: DataFrame, profiles: LanguageProfiles, *, text_column: str = "text", lang_column: str = "lang_pred", score_column: str = "lang_score") -> DataFrame:
    """Add each text's language and its cosine; columns of these names are replaced.

    Texts that are null or have no letter get ``und`` with score 0.
    """
    names = [c for c in docs.columns if c not in (lang_column, score_column)]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    position = names.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = profiles.predict(batch.column(position))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores)], names=[*names, lang_column, score_column])

    added = [StructField(lang_column, StringType()), StructField(score_column, DoubleType())]
    return kept.mapInArrow(predict, StructType([*kept.schema.fields, *added]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    profiles = fit_languages(docs.where(~in_fold("doc_id")))
    found = identify_language(docs.select("doc_id", "text"), profiles, score_column="score")
    return found.select("doc_id", in_fold("doc_id").alias("held_out"), "lang_pred", "score")
