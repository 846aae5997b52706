"""Removal of long repeated strings against brute force. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from betwatch.llm import jobs
from betwatch.llm.repeated_bytes import SLICES, _slices, without_repeated_bytes


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus(seed: int) -> list[str | None]:
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefghé", k=chance.randint(1, 9))) for _ in range(500)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    passages = [text(n) for n in (30, 60, 90, 200)]
    out = [text(chance.randint(0, 150)) for _ in range(40)]
    for _ in range(60):  # passages in other surroundings, some cut short or changed
        passage = chance.choice(passages)
        a, b = sorted(chance.choices(range(len(passage)), k=2))
        out.append(text(chance.randint(0, 40)) + chance.choice([passage, passage[a:b], passage[:a] + "#" + passage[a:]]) + text(chance.randint(0, 40)))
    out += [out[5]] * 20 + [passages[3] * 3]
    return out + [None, "", "short", "é" * 700, "x" * 3000, "ab" * 900, " " * 500, "x" * 399, "x" * 400, "word " * 400]


@pytest.mark.parametrize("seed, length", [(1, 400), (2, 100)])
def test_equals_brute_force(spark, seed, length):
    texts = corpus(seed)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(6), length)
    result = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in found.collect()}
    assert result == dict(enumerate(brute_force(texts, length)))


def test_first_look_needs_few_rows():
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(chance.choices(words, k=600)) for _ in range(50)]
    batch = pa.RecordBatch.from_pydict({"row": range(50), "body": texts})
    assert _slices(400, SLICES[0])(batch).num_rows < sum(map(len, texts)) / 80


def test_text_longer_than_a_part(spark):
    chance = random.Random(3)
    unit = "".join(chance.choices("abcdefgh ", k=1_500_000))
    rows = [(1, unit), (1, unit[1_048_000:1_049_500] + "!"), (None, "!" + unit[-500:])]
    found = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted([(s.start, s.end) for s in r.spans] for r in found)
    assert spans == [[(0, 1500)], [(1, 501)], [(1_048_000, 1_049_500), (1_499_500, 1_500_000)]]


def test_rows_without_ids_and_empty_table(spark):
    text = "".join(random.Random(4).choices("abcdefgh ", k=450))
    schema = "doc_id long, text string"
    assert [len(r.kept) for r in without_repeated_bytes(spark.createDataFrame([(None, text)] * 2, schema)).collect()] == [0, 0]
    assert without_repeated_bytes(spark.createDataFrame([], schema)).collect() == []


def test_report_of_documents(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents").collect()
    expected = [(*rest, hashlib.sha256(kept).hexdigest()) for *rest, kept in brute_force([r.text for r in docs], 400)]
    assert {tuple(r) for r in jobs.bytes_without_repeats(spark, sf0001).collect()} == {(d.doc_id, *e) for d, e in zip(docs, expected)}
