"""Collocations against plain counting of every phrase, on texts made up for the tests."""

import collections
import random
import re

import pytest

from tarmac.llm import phrases


def slow_collocations(rows, min_count, top):
    counts = collections.defaultdict(collections.Counter)
    totals = collections.Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in candidates.items():
            inside |= {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 100 * own[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Été", "the", "The"]
    weights = [1 / (i + 1) for i in range(63)]
    fixed = [" ".join(draw.choices(words, k=k)) for k in (2, 3, 4, 5, 6, 7)]
    made = []
    for i in range(400):
        parts = [" ".join(draw.choices(words, weights, k=draw.randint(0, 12))) + draw.choice(["", ",", ". ", "\n", "\t"]) for _ in range(8)]
        made.append((i, " ".join(parts + draw.sample(fixed, 2)), draw.choice(["en", "fr", None])))
    return [*made, (None, None, "en"), (400, "", "de"), (400, " .,", "de"), (401, "a a a a a a a a a a a a a", "fr")]


@pytest.mark.parametrize(("min_count", "top"), [(5, 40), (20, 15), (5, 100000), (9, 1)])
def test_collocations(spark, rows, min_count, top):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, lang string, score int").repartition(4)
    assert sorted(map(tuple, phrases.collocations(docs, min_count=min_count, top=top).collect())) == slow_collocations(rows, min_count, top)


def test_nothing_to_find(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert phrases.collocations(docs.limit(0)).collect() == []
    assert phrases.collocations(docs, min_count=10**6).collect() == []


def test_text_is_not_shuffled_to_spell_phrases(spark):
    """However many phrases are found, only they are shuffled; the hashed text here is made up."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        streams = spark.createDataFrame([(1, bytearray(64))], "block bigint, words binary")
        counted = spark.createDataFrame([(5, 100, 1)], "phrase bigint, n bigint, at bigint")
        plan = phrases._parts_of_phrases(streams, counted)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan.split("MapInArrow")[1]
