"""Shared ids, large ids and long white space. All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from betwatch.llm import substring_dedup
from betwatch.llm.substring_dedup import repeated_passages, without_passages
from betwatch.llm.token_counts import count_tokens, text_lengths

SCHEMA = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=6)) for _ in range(n))


def test_passages_of_texts_that_share_an_id(spark):
    passage, other = prose(1, 60), prose(2, 60)
    docs = spark.createDataFrame([(1, passage, 0), (2, "x y z " + passage, 0), (2, other, 0)], f"{SCHEMA}, spans int")
    cut = without_passages(docs, repeated_passages(docs))
    texts = {r.text for r in cut.collect()}
    assert passage in texts and other in texts
    assert min(len(t) for t in texts) < 60
    assert cut.columns == docs.columns


@pytest.mark.parametrize("share", [0.02, 0.9])
def test_one_passage_of_many_texts_is_kept_once(spark, monkeypatch, share):
    passage = prose(3, 60)
    monkeypatch.setattr(substring_dedup, "HOT_SAMPLE", share)  # with 0.9, it is found to be frequent
    docs = spark.createDataFrame([(i, prose(i + 10, 30) + "\n" + passage) for i in range(200)], SCHEMA)
    found = repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 200))
    assert {r.kept_id for r in found} == {0}


@pytest.fixture
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_token_counts_of_long_white_space(spark, ranks):
    from betwatch.llm.token_counts import _encoding

    with open(ranks, "rb") as file:
        encoding = _encoding(file.read())
    for text in ["a" + " " * 1500 + "b", " " * 2000, "\n" * 1200 + "a", "a " + "\t " * 800 + "　b" + " " * 1000 + "!", "", "word"]:
        assert count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "a"), (2, None)], SCHEMA)
    assert {r.doc_id: r.n_tokens for r in text_lengths(docs, ranks).collect()} == {1: count_tokens(encoding, " " * 1_000_000 + "a"), 2: 0}


def test_rows_without_own_id_get_unused_keys(spark, tmp_path):
    ids = [1, 2**63 - 1, -(2**63), None, None, 7, 7]
    spark.createDataFrame([(i, "a b") for i in ids], SCHEMA).write.parquet(str(tmp_path / "docs"))
    keyed = corpus_pipeline.keyed(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert len({r.row_key for r in keyed}) == len(ids)
    assert {r.doc_id for r in keyed if r.row_key == r.doc_id} == {1, 2**63 - 1, -(2**63)}
    assert len(corpus_pipeline.distinct_texts(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()) == 1
