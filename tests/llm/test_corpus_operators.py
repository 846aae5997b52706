"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from betwatch.llm import decontamination, lm_scoring, substring_dedup, warc
from betwatch.llm.bpe import TokenTexts, WordBpe
from betwatch.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from betwatch.llm.near_dedup import near_duplicates
from betwatch.llm.quality import quality_scores
from betwatch.llm.token_counts import context_totals
from betwatch.llm.toxicity import toxicity_scores

ODD = [None, "", " ", "a", "a", "A  a", "a\n\n a", "x" * 50_000, "word " * 30_000, "É é\x00", "\x85 \x1c"]


def frame(spark, texts, **more):
    """Documents with an extra column whose name an operator uses too."""
    rows = [(i, t, True) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None)], "doc_id long, text string, kept boolean")


def result(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[chance.choice(words) for _ in range(chance.randint(5, 90))] for _ in range(25)]
    out = []
    for text in base:
        for _ in range(6):
            copy = list(text)
            for _ in range(chance.randint(0, max(1, len(copy) // 8))):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            out.append(" ".join(copy))
    return out + ODD


def test_golomb_codes_round_trip():
    for n in (1, 2, 1000):
        values = np.unique(np.random.default_rng(n).integers(0, 1 << 58, n, dtype=np.uint64))
        shift, code = golomb_encode(values)
        assert (golomb_decode(shift, len(values), code) == values).all()


def test_exact_duplicates_match_brute_force(spark, texts):
    found = result(exact_duplicates(frame(spark, texts)))
    bodies = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, body in enumerate(bodies):
        row = found[i]
        assert (row.keep_id, row.group_size) == (bodies.index(body), bodies.count(body))
        assert row.text_sha256 == hashlib.sha256(body.encode()).hexdigest() and row.kept == (row.keep_id == i)
    assert found[None].kept


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, texts, width):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = result(near_duplicates(frame(spark, texts), width=width))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == list(zip(map(len, sets), component))


def test_near_copies_without_an_id_are_linked(spark):
    rows = [(4, "one text of a few words"), (None, "One text of a few  words"), (None, "another text")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 4, False), (4, 4, True)]


def test_pipeline_stages_decide_on_rows(spark, tmp_path):
    leak = "one two three four five six seven eight nine ten eleven"
    texts = [f"text {i} " + " ".join(f"w{i}-{j}" for j in range(20)) for i in range(6)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, leak), (None, texts[2]), (None, texts[2]), (None, leak), (3, texts[3]), (None, texts[3]), (4, texts[4])]
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    keys = [r.row_key for r in corpus_pipeline.keyed(docs).collect()]
    assert len(set(keys)) == len(rows) and {3, 4} < set(keys)
    clean = sorted((i or 0, t) for i, t in [(1, texts[0]), (2, texts[1]), (None, texts[2]), (3, texts[3]), (4, texts[4])])
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents):
        found = [(r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect()]
        assert sorted(x for x in found if x[1] != leak) == clean and len(found) == len(clean) + 1
    found = corpus_pipeline.unseen_benchmarks(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == sorted((i or 0, t) for i, t in rows if t != leak)


def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        definition = file.read()
    ours, table, theirs = WordBpe(definition), TokenTexts(definition), Tokenizer.from_file(path)
    theirs.no_truncation()
    theirs.no_padding()
    chance = random.Random(1)
    parts = ["a", "the", "ing", "'s", "é", "Σ", "İ", "ß", "\x85", " ", "\n", "<|endoftext|>", "1", "漢", "😀", "!!", "haha"]
    for text in [*(t for t in ODD if t is not None), *("".join(chance.choices(parts, k=12)) for _ in range(3000))]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        written, found = ours.encode(text)
        assert found.tolist() == ids and written == " ".join(map(str, ids))
        assert table.decode(found) == theirs.decode(ids, skip_special_tokens=False)


def test_benchmark_hits_match_brute_force(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven"
    docs = ["x, " + item.upper().replace(" ", " - ") + "! y", "two three four", "short item here", *ODD]
    items = spark.createDataFrame([(7, item), (8, "Short item"), (9, None), (None, "x")], "item_id long, text string")
    for block_bytes in (1 << 20, 1):  # one automaton, then a scan for each item
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        found = result(decontamination.benchmark_hits(frame(spark, docs), items))
        assert [[docs[i][h.start : h.end] for h in found[i].hits] for i in range(3)] == [item.upper().split(), [], ["short", "item"]]
        assert [found[i]["items"] for i in range(4)] == [[7], [], [8], []]


def test_archives_round_trip_at_any_split(spark, tmp_path):
    payloads = [*ODD, "\x1f\x8b\x08 WARC/1.1", *(os.urandom(3000).hex() for _ in range(30))]
    pages = spark.createDataFrame([(i, None, t) for i, t in enumerate(payloads)], "page_id long, url string, html string")
    archives = warc.write_warc(pages.repartition(2), f"file://{tmp_path}/archives")
    for split in (777, 1 << 20):
        found = {r.id: r for r in warc.read_warc(archives, split).collect()}
        assert len(found) == len(payloads)
        for i, text in enumerate(payloads):
            same = [j for j, t in enumerate(payloads) if (t or "") == (text or "")]
            row = found[i]
            assert (row.record_type, row.refers_to) == (("response", None) if same[0] == i else ("revisit", same[0]))
            assert row.payload_digest == warc.payload_digest((text or "").encode())
            assert row.payload is None or row.payload.decode() == (text or "")


def test_repeated_passages_keep_the_first_and_can_be_cut(spark):
    passage = " ".join(f"Part {i} of the text that two documents have in common." for i in range(5))
    docs = ["A few words of its own come before. " + passage, "Other words of another text come first here. " + passage + " And after.", "Clean text. Nothing else.", *ODD[:7]]
    source = frame(spark, docs)
    found = substring_dedup.repeated_passages(source)
    assert [(r.doc_id, r.kept_id, docs[1][r.start : r.end].strip()) for r in found.collect()] == [(1, 0, passage)]
    cut = result(substring_dedup.without_passages(source, found))
    assert cut[1].text.split() == "Other words of another text come first here. And after.".split() and cut[0].text == docs[0]


def test_passages_are_found_at_any_word_offset(spark):
    passage = " ".join(f"p{i}" for i in range(500))
    docs = [passage, *(" ".join(f"é{lead}-{i}" for i in range(lead)) + " " + passage for lead in range(1, 30))]
    found = substring_dedup.repeated_passages(frame(spark, docs)).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 30))
    for r in found:
        assert r.n_words >= 480 and docs[r.doc_id][r.start : r.end] in passage and r.n_words == len(docs[r.doc_id][r.start : r.end].split())
        assert docs[r.kept_id][r.kept_start :].startswith(docs[r.doc_id][r.start : r.end].split()[0])


def test_passages_of_short_lines_are_whole(spark):
    short = [" ".join(f"s{i}-{j}" for j in range(5)) for i in range(12)]
    uneven = [" ".join(f"u{i}-{j}" for j in range(n)) for i, n in enumerate((20, 3, 20, 3, 20))]
    docs = ["\n".join(short), "\n".join(uneven), "Own line\n" + "\r\n\r\n    ".join(short) + "\nend", "\n   ".join(uneven)]
    docs.append("\n".join(f"{line}\nother {i}" for i, line in enumerate(short)))  # short lines apart are no passage
    found = substring_dedup.repeated_passages(frame(spark, docs)).collect()
    assert sorted((r.doc_id, r.kept_id, r.n_words) for r in found) == [(2, 0, 60), (3, 1, 66)]


def test_model_is_a_distribution_and_learns(spark, texts, monkeypatch):
    docs = frame(spark, texts)
    learn = F.col("doc_id") % 5 != 0
    whole = result(lm_scoring.score_texts(docs, learn))
    assert whole[0].n_tokens == len(texts[0].split()) + 1 and whole[0].score > 1.5 * whole[0].base_score
    monkeypatch.setattr(lm_scoring, "BLOCK_ROWS", 300)  # many blocks give the same sums
    blocks = result(lm_scoring.score_texts(docs, learn))
    assert all(np.isclose(blocks[i].score, r.score, rtol=1e-4) and blocks[i].n_known == r.n_known for i, r in whole.items())
    grams = np.array([int.from_bytes(x, "big") for x in (b"abc", b"abd", b"bcb", b"cba")], np.uint64)
    trie = lm_scoring.ContextTrie(grams, np.array([3, 1, 2, 2]), np.array(sorted(b"abcd"), np.uint64), np.array([2, 2, 3, 1]), 2)
    for context in (b"ab", b"xb", b"zz"):
        keys = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert np.isclose((10 ** trie.logs(keys)).sum(), 1)


def test_rare_symbols_after_frequent_ones_keep_their_share():
    grams = np.array([int.from_bytes(x, "big") for x in (b"xa", b"yb")], np.uint64)
    counts = np.array([3_000_000_000, 100])
    trie = lm_scoring.ContextTrie(grams, counts, np.array(sorted(b"ab"), np.uint64), counts, 1)
    keys = np.uint64(ord("x") << 8) + np.arange(256, dtype=np.uint64)
    assert np.isclose((10 ** trie.logs(keys)).sum(), 1)


def test_rows_stay_apart_in_several_scans(spark, monkeypatch):
    rows = [(1, "one two three"), (1, "one two three"), (None, "one two"), (None, "four five six seven"), (2, "five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two"), (8, "five six"), (9, "two three")], "item_id long, text string")

    def results():
        scores = lm_scoring.score_texts(docs, F.lit(True)).collect()
        hits = decontamination.benchmark_hits(docs, items).collect()
        return (
            sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3), round(r.score, 3)) for r in scores),
            sorted((r.doc_id or 0, r.n_words, r["items"], r.hits) for r in hits),
        )

    whole = results()
    monkeypatch.setattr(lm_scoring, "BLOCK_ROWS", 20)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    assert results() == whole and list(map(len, whole)) == [len(rows)] * 2


def test_context_totals_match_brute_force(spark):
    lengths = [0, 3, 3, 10, 7]
    rows = context_totals(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).collect()
    assert sorted(r.context for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.context) for n in lengths)
        assert r.share_fitting == pytest.approx(sum(n <= r.context for n in lengths) / len(lengths))


def test_classifiers_hold_out_labels_and_take_odd_rows(spark):
    chance = random.Random(2)
    words = [f"plain{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(600):
        text = [chance.choice(words) for _ in range(40)]
        toxic, good = i % 5 == 0, i % 3 != 0
        text += ["nastyword", "vileword"] * toxic
        docs.append(" ".join(text if good else [f"{w}$$$ |" for w in text]))
        labels.append((i, int(good), int(toxic)))
    source, known = frame(spark, docs + ODD), spark.createDataFrame([*labels, (700, None, None)], "doc_id long, quality int, toxic int")
    for score, column in ((toxicity_scores, 2), (quality_scores, 1)):
        found = result(score(source, known, F.col("doc_id") % 4 != 1))
        assert len(found) == len(docs) + len(ODD) + 1 and all(0 <= r.score <= 1 for r in found.values())
        held = range(1, 600, 4)
        assert np.mean([(found[i].score >= 0.3) == labels[i][column] for i in held]) > 0.95
        assert len(result(score(source, known.limit(0), F.lit(True)))) == len(found)


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, substring_dedup.repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
