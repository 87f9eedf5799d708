"""Matrix BPE against the public library that reads the same rank files."""

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tarmac.llm import padded_bpe

# How texts are split before their pieces are encoded.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(library, ranks_path):
    """Made-up texts: odd spaces, several scripts, and pieces longer than the widest matrix."""
    draw = random.Random(2)
    texts = ["".join(draw.choices("ab c'sdtTHE  \n\t.,1234é日本語ßخ　\x85\x1c\U0001f600", k=draw.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 3000 + "x", "ab" * 2000, "=-" * 2000, "the" * 1000, "日本" * 700]
    texts += ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (511, 512, 513, 20000)]
    texts += ["<|endoftext|>", "", None]
    found = padded_bpe.encode_column(pa.array(texts, pa.string()), padded_bpe.RankVocabulary(ranks_path))
    assert found.to_pylist() == [library.encode_ordinary(t or "") for t in texts]


def test_columns_of_odd_tables(spark, library, ranks_path):
    rows = [(1, "It's fine", 5), (1, None, 6), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids int")
    found = padded_bpe.encode_texts(docs, ranks_path, decoded_column="decoded")
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(i, t, library.encode_ordinary(t or ""), t or "") for i, t, _ in rows], key=repr)
    replaced = padded_bpe.encode_texts(docs, ranks_path, ids_column="text")
    assert [r["text"] for r in replaced.where("doc_id IS NULL").collect()] == [[]]
    assert padded_bpe.encode_texts(docs.limit(0), ranks_path).collect() == []


def test_digests_of_documents(spark, library, small_dir):
    found = {r["doc_id"]: r for r in padded_bpe.encoded_documents(spark, small_dir).collect()}
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        text = r["text"] or ""
        ids = library.encode_ordinary(text)
        expected = (r["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(text))
        assert tuple(found[r["doc_id"]]) == expected
