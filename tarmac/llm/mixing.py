"""Mix text sources to target weights by repeating and dropping whole documents.

Each source gets a share of the budget in proportion to its weight, but never
more than ``max_repeats`` times its own words; what a full source cannot take
goes to the others by weight.  A source's repetition rate is its target over its
size.  Every document is taken ``floor(rate)`` times, plus once more with a
probability equal to the rate's fraction, decided by a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import written

BROADCAST_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_column: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: float) -> DataFrame:
    """Target words of each source, from (source, source_size).

    Sources take ``weights`` in turn, in code-point order with null last.  With
    sources sorted by how soon they fill up (capacity over weight), the first
    ones are full and the others share the rest by weight; source ``i`` is full
    if the level reached with all sooner ones full is at least its own limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sooner = Window.orderBy("limit", "place")
    earlier = sooner.rowsBetween(Window.unboundedPreceding, -1)
    later = sooner.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    leveled = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("capacity", max_repeats * F.col("source_size"))
        .withColumn("limit", F.col("capacity") / F.col("weight"))
        .withColumn("spare", budget * F.sum("source_size").over(every) - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("spare") / F.sum("weight").over(later))
        .withColumn("full", F.col("level") >= F.col("limit"))
        .withColumn("shared", F.min(F.when(~F.col("full"), F.struct("limit", "place", "level"))).over(every)["level"])
    )
    target = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("shared"))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def plan_mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_repeats: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 11,
) -> DataFrame:
    """Per document: doc_id, size, source_size, target and copies, the times that the mix takes it.

    ``budget`` is the mix's size as a multiple of all words.  The draw depends
    only on the seed, the id and the text, so reruns agree; rows that repeat
    are drawn alike.  Null texts have size 0, and null is a source of its own.
    A source without words has target 0 and its documents are not taken.
    """
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        word_count(text_column).alias("size"),
        F.xxhash64(F.col(id_column), F.col(text_column), F.lit(seed)).alias("draw"),
    )
    sized = written(sized, "mix-sizes")
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, max_repeats), "mix-targets")
    if len(targets.limit(BROADCAST_ROWS + 1).collect()) <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).alias("copies"),
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the plan takes its document.

    Takes the options of ``plan_mix``.  Columns are those of ``docs``; rows
    without an id are not taken.
    """
    id_column = options.get("id_column", "doc_id")
    plan = plan_mix(docs, **options).where("copies > 0 AND doc_id IS NOT NULL")
    copies = plan.groupBy(F.col("doc_id").alias("_mix_id")).agg(F.max("copies").alias("_mix_copies"))
    taken = docs.join(copies, F.col(id_column) == F.col("_mix_id"))
    repeated = taken.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
    return repeated.select(*[docs[f"`{c}`"] for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document, with sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
