"""Text operators against brute force, on rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import bpe, language, mixing, near_texts, passages, quality, repeats

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies int"


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, empty, null and odd ones, and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(400)]
    make = lambda n: " ".join(draw.choices(words, k=n))
    passage = make(90)
    texts = [make(draw.randint(1, 200)) for _ in range(40)]
    texts += [texts[3]] * 5 + [texts[4].upper(), texts[5] + " end", make(30) + "\n" + passage + "\n" + make(20), passage + " " + make(60), "x " * 500]
    texts += [passage, None, "", " \n\t ", "one", "it's <|endoftext|> 日本語\r\n  ok", make(20000) + passage]
    texts += ["\n".join([make(12), texts[0][:200], make(9)]) for _ in range(5)]
    sources = ["a", "b", None, "c"]
    return [(i, t, "en" if i % 3 else None, sources[i % 4], len(t or ""), 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_of(sets, percent=80):
    """Smallest id reachable through links between sets, comparing all pairs."""
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def shingles(text, n):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in word_list(text)]
    return frozenset(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) or (frozenset([tuple(w)]) if w else frozenset())


def test_near_duplicate_texts(docs, rows, empty):
    sets = {i: shingles(t, 4) for i, t, *_ in rows}
    root = groups_of(sets)
    found = near_texts.link_near_duplicates(docs, shingle_words=4).collect()
    assert sorted(tuple(r) for r in found) == [(i, len(sets[i]), root[i], root[i] == i) for i in sorted(sets)]
    assert near_texts.link_near_duplicates(empty).collect() == []


def test_leftover_components_are_compared_in_blocks(spark):
    """A chain of texts, each like the next but not like the first, is one group."""
    words = [f"w{i}" for i in range(300)]
    chain = [(i, " ".join(words[: 200 + 8 * i]), "en", "a", 0, 1) for i in range(8)]
    found = near_texts.link_near_duplicates(spark.createDataFrame(chain, SCHEMA)).collect()
    root = groups_of({i: shingles(t, 5) for i, t, *_ in chain})
    assert {r["doc_id"]: r["component_id"] for r in found} == root


def later_matches(sets, percent=80):
    """Places of the sets that resemble one at an earlier place, comparing all pairs."""
    places = sorted(sets)
    similar = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    return {p for k, p in enumerate(places) if any(similar(sets[p], sets[q]) for q in places[:k])}


def sets_of_lines(rows):
    return {(i, k): shingles(line, 5) for i, t in rows for k, line in enumerate((t or "").split("\n")) if word_list(line)}


def test_repeated_passages(docs, rows, empty):
    first = {}
    for i, t, *_ in rows:
        w = word_list(t)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, t, *_ in rows:
        w = word_list(t)
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        assert tuple(found[i]) == (i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert passages.remove_repeated_passages(empty).collect() == []


def test_repeated_strings(docs, rows, empty):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    count = collections.Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    found = {r["doc_id"]: r for r in repeats.remove_repeated_strings(docs).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if count[b[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i]) == (i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    assert repeats.remove_repeated_strings(empty).collect() == []


def test_token_ids_equal_the_tokenizers_library(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = bpe.decode_texts(bpe.encode_texts(docs, path), path).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert (r["token_ids"], r["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode_texts(empty, path).collect() == []


def test_mix_meets_targets(docs, rows, empty):
    plan = {r["doc_id"]: r for r in mixing.plan_mix(docs).collect()}
    sizes = {i: len(word_list(t)) for i, t, *_ in rows}
    totals = collections.Counter()
    for i, _, _, source, *_ in rows:
        totals[source] += sizes[i]
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    targets, left, budget = {}, dict(totals), 1.5 * sum(totals.values())
    while left:
        level = budget / sum(weights[s] for s in left)
        full = [s for s in left if weights[s] * level >= 2 * left[s]]
        for s in full or list(left):
            targets[s] = 2 * left[s] if full else weights[s] * level
            budget -= targets[s] if full else 0
            del left[s]
    for i, _, _, source, *_ in rows:
        r = plan[i]
        assert (r["size"], r["source_size"]) == (sizes[i], totals[source])
        assert r["target"] == pytest.approx(targets[source])
        rate = targets[source] / totals[source]
        assert int(rate) <= r["copies"] <= -(-rate // 1)
    mixed = collections.Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert mixed == {i: r["copies"] for i, r in plan.items() if r["copies"]}
    assert mixing.mix_sources(empty).collect() == []


def test_quality_on_held_out_documents(spark, medium_dir):
    scored = quality.quality_scores(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scored.collect())


def test_quality_of_odd_rows(docs, rows, empty, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (7, None)], "doc_id bigint, quality int")
    model = quality.fit_quality(docs, labels, epochs=1)
    assert quality.score_quality(docs, model, score_column="copies").count() == len(rows)
    untrained = quality.fit_quality(empty, labels)
    assert {r["quality_score"] for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_language_on_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).where("held_out")
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    held = found.join(truth, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.98 * len(held)


def test_language_vectors_equal_a_slow_version(monkeypatch):
    texts = ["Ab ba, ab", "", "x", "12 ..", "中文字中文字", "ÉÉé a"]
    monkeypatch.setattr(language, "BLOCK_GRAMS", 3)
    expected = np.zeros((3, language.DIMENSIONS))
    for i, text in enumerate(texts):
        plain = [0, *(ord(c.lower()) if c.isalpha() else 0 for c in text), 0]
        # A blank has a vector too, so that a word's ends count.
        vector = {p: language.letter_vectors(np.array([p]))[0].astype(int) for p in plain}
        for a, b, c in zip(plain, plain[1:], plain[2:]):
            if b:
                expected[i % 3] += vector[a] * np.roll(vector[b], 1) * np.roll(vector[c], 2)
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    found = language.bundles(np.frombuffer(b"".join(data), np.uint8), offsets, np.arange(6) % 3, 3)
    assert (found == expected).all()


def test_language_of_odd_rows(docs, rows, empty):
    found = {r["doc_id"]: r for r in language.identify_language(docs, language.fit_languages(docs)).collect()}
    for i, t, *_ in rows:
        known = any(c.isalpha() for c in t or "")
        assert found[i]["lang_pred"] == ("en" if known else "und")
    none = language.fit_languages(empty)
    assert {r["lang_pred"] for r in language.identify_language(docs, none).collect()} == {"und"}


def test_digest_of_a_text_without_repeats(spark, small_dir):
    found = passages.documents_without_repeated_passages(spark, small_dir).where("n_removed = 0 AND n_words > 0").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(f"doc_id = {found['doc_id']}").first()["text"]
    assert found["kept_sha256"] == hashlib.sha256(" ".join(word_list(text)).encode()).hexdigest()
