"""Vector operators, components and suffix arrays against brute force."""

import random

import numpy as np
import pyarrow as pa

from tarmac.llm import components, near_vectors, search, suffixes, vectors

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def made_up_vectors():
    """Random vectors with copies, near copies, and unusable ones."""
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 8))
    rows = [*base, *base[:5], *(base[5] + draw.normal(size=(20, 8)) * 0.05), np.zeros(8)]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] + [0.0] * 7, [1.0]]
    return [(i, v if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate([*rows, *odd])]


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    rows = made_up_vectors()
    x = np.array([v for _, v, _ in rows[:85]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.array([root[linked[i]].min() for i in range(len(x))])
    found = {r["vec_id"]: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, *_ in rows:
        links, first = (linked[i].sum() - 1, root[i]) if i < 85 else (0, i)
        assert tuple(found[i]) == (i, links, first, first == i)
    assert near_vectors.link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 3.0, 0.1]), (5, [1.0, 0.0, 0.0]), (6, [1.0]), (7, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.link_vectors(table).collect()}
    assert found == {1: (2, 1), 2: (1, 2), 3: (2, 1), 4: (1, 2), 5: (0, 5), 6: (0, 6), 7: (2, 1)}
    usable = vectors.usable_vectors(table, "vec_id", "embedding")
    best = search.search_largest_products(usable, usable, k=1).collect()
    assert {r["query_id"]: (r["vec_id"], r["score"]) for r in best} == {1: (3, 2.0), 2: (4, 3.0), 3: (1, 2.0), 4: (2, 3.0), 5: (2, 0.0), 7: (3, 2.0)}
    assert search.search_largest_products(usable.where("false"), usable.where("false")).collect() == []


def test_largest_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(search, "RING_ROWS", 4)
    usable = vectors.usable_vectors(spark.createDataFrame(made_up_vectors(), SCHEMA), "vec_id", "embedding")
    whole = usable.select("id", search.whole_steps("vector", 4).alias("vector"))
    data = {r["id"]: np.array(r["vector"]) for r in whole.collect()}
    found = search.search_largest_products(whole.where("id % 3 = 0"), whole, k=7).orderBy("query_id", "rank").collect()
    expected = []
    for q in sorted(i for i in data if i % 3 == 0):
        best = sorted((-float(data[q] @ v), i) for i, v in data.items() if i != q and len(v) == len(data[q]))[:7]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_queries_are_searched_in_blocks(spark, monkeypatch):
    """No group holds much more than a block of queries, and every query meets every vector once."""
    monkeypatch.setattr(search, "BLOCK_ROWS", 50)

    def met(group, pivots, largest, k):
        asks, ids = group.column("asks").to_numpy(), group.column("id").to_numpy()
        assert asks.sum() <= 100
        query, other = np.repeat(ids[asks], (~asks).sum()), np.tile(ids[~asks], asks.sum())
        return pa.table({"query_id": query, "vec_id": other, "score": np.zeros(len(query))})

    monkeypatch.setattr(search, "search_block", met)
    table = spark.range(200).selectExpr("id", "array(double(id), 1D) AS vector")
    found = search.search_largest_products(table, table, k=1000).select("query_id", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(i, j) for i in range(200) for j in range(200)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i + 1, i) for i in range(20, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 20 for i in range(21, 41)} | {i: 100 for i in range(101, 130)}


def test_suffix_arrays():
    draw = random.Random(2)
    for _ in range(300):
        text = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(1, 50))]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        array = suffixes.suffix_array(np.array(text))
        assert array.tolist() == order
        shared = suffixes.common_prefixes(np.array(text), array)
        assert ((suffixes.common_prefixes(np.array(text), array, 3) >= 3) == (shared >= 3)).all()
        for one, two in zip(order[1:], order):
            same = 0
            while max(one, two) + same < len(text) and text[one + same] == text[two + same]:
                same += 1
            assert shared[one] == same
