"""Runs of repeated words against a search of every stretch, on texts made up for the tests."""

import random

import pytest

from tarmac.llm import periodic


def slow_runs(words):
    """All runs, found by following every lag from every word."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            stretch = words[start : i + q]
            smaller = any(all(stretch[k] == stretch[k + d] for k in range(len(stretch) - d)) for d in range(1, q))
            if i > start and len(stretch) >= max(6, 4 * q) and not smaller:
                found.append((start, len(stretch), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = [" ".join(draw.choices("ab", k=draw.randint(0, 60))) for _ in range(150)]
    made += [" ".join(draw.choices("abc", k=draw.randint(1, 5)) * draw.randint(1, 9)) + " end" for _ in range(150)]
    for period in (7, 8, 15, 16, 33, 100):
        unit = [draw.choice("abcd") for _ in range(period)]
        made += [" ".join(["x", *(unit * 5)[:n], "y", *unit * 4]) for n in (4 * period - 1, 4 * period, 4 * period + 3)]
    unit = [str(i) for i in range(40)]
    made += [" ".join((unit + ["a"] * 9 + unit[:7]) * 5), "a " * 500, "a b\tA\n" * 9, "", None, " \n", "one", "a a a a a a", "a a a a a", "a b a b a b a"]
    return made


def test_runs_and_collapsed_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = slow_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_rows_without_id_and_repeated_ids(spark):
    rows = [(None, "a " * 6), (1, "b " * 8), (1, "c"), (1, "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted((r["doc_id"] or 0, len(r["runs"]), r["text"]) for r in periodic.collapse_runs(docs).collect()) == [(0, 1, "a"), (1, 0, "c"), (1, 0, "c"), (1, 1, "b")]
    assert periodic.summarize_runs(docs.limit(0)).collect() == []


def test_strongest_run(spark):
    """Six periods of one word weigh as much as six of two; the first run counts."""
    docs = spark.createDataFrame([(1, "x y " * 6 + "z " * 6 + "q"), (2, "z")], "doc_id bigint, text string")
    one, two = sorted(periodic.summarize_runs(docs).collect())
    assert one[:6] == (1, 2, 0, 12, 2, 6000)
    assert two[:6] == (2, 0, None, None, None, None)
