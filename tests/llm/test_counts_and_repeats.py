"""Token counts against the library, periodic runs and hard negatives against brute force; all rows are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from advertlake.llm import hard_negatives, repeats, rtree, token_counts
from advertlake.llm.recompression import Grammar


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = [
    None, "", " ", "  \n\n  x", "a  b  c    d", "it's IT'S 's x's '", "<|endoftext|>a <|endoftext|><|endoftext|> b",
    "náive 日本語 ไทย \U0001f600\U0001f600", "9² 1,000.50 --- ...!?", "tabs\tand\r\nends \x1c\x00", "word " * 3000,
]


def test_token_counts_equal_the_library(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 500)
    pieces = ["the", " th", "été", " ", "  ", "\n", "'ll", "!", "42", " ", "<|endoftext|>", "中", "Qzx"]
    dice = random.Random(3)
    texts = ODD_TEXTS + ["".join(dice.choices(pieces, k=dice.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, vocabulary, limit=20).collect()}
    library = Tokenizer.from_file(vocabulary)
    for number, text in enumerate(texts):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[number] == (len((text or "").encode()), tokens, tokens > 20), repr(text)


def test_every_row_is_counted_on_its_own(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    found = token_counts.count_tokens(docs, vocabulary).select("doc_id", "n_bytes", "n_tokens").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 3, 2), (1, 3, 2), (None, 0, 0), (None, 1, 1)]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def runs_by_hand(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            to = at
            while to + period < len(words) and words[to] == words[to + period]:
                to += 1
            if to > at and to + period - at >= max(least, 2 * period):
                found.setdefault((at, to + period - at), period)
            at = to + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_extensions_equal_comparison_word_by_word():
    dice = np.random.default_rng(2)
    for _ in range(200):
        line = np.tile(dice.integers(0, 3, dice.integers(1, 9)), 12)[:dice.integers(2, 50)]
        line = np.append(line, 3)
        a, b = np.triu_indices(len(line) - 1, 1)
        for i, j, found in zip(a, b, Grammar(line).extensions(a, b)):
            assert found == next(n for n in range(len(line)) if line[i + n] != line[j + n])


def test_runs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", 90)
    monkeypatch.setattr(repeats, "PAIRS_AT_ONCE", 50)
    dice = random.Random(4)
    texts = [None, "", " \n ", "one", "a " * 40, "a b " * 9 + "c", "x y " * 12]
    for _ in range(150):
        part = dice.choices("abc", k=dice.randint(1, 9))
        texts.append(" ".join(dice.choices("abcd", k=dice.randint(0, 20)) + part * dice.randint(1, 5) + dice.choices("ab", k=4)))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in repeats.periodic_runs(docs, least=6).collect()}
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_hand(words, 6)
        assert [tuple(r) for r in found[number].runs] == runs, text
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[number].collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 12), (1, "a " * 12), (None, "b")], "doc_id long, text string")
    assert sorted(len(r.runs) for r in repeats.periodic_runs(docs).collect()) == [0, 1, 1]
    assert repeats.periodic_runs(docs.limit(0)).count() == 0


def negatives_by_hand(rows: dict[int, tuple[np.ndarray, int]], anchors: list[int]) -> set[tuple]:
    found = set()
    for anchor in anchors:
        query, label = rows[anchor]
        scored = sorted(((-int(v @ query), i, own) for i, (v, own) in rows.items() if i != anchor), key=lambda s: s[:2])
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    dice = np.random.default_rng(6)
    made = dice.standard_normal((1500, 6)).round(1)
    made[40:60] = made[10]  # many equal scores
    labels = dice.integers(0, 3, len(made)).tolist()
    odd = [(9000, None, 1), (9100, [1.0] * 6, None), (9200, [None] * 6, 1), (9300, [float("nan")] * 6, 1), (9400, [], 1), (None, [1.0] * 6, 1)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(made, labels))] + odd + [(3, made[3].tolist(), labels[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("asked", F.lit("other"))
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 50 == 0)
    whole = {i: (np.floor(256 * v), label) for i, (v, label) in enumerate(zip(made, labels))}
    assert {tuple(r) for r in found.collect()} == negatives_by_hand(whole, list(range(0, 1500, 50)))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_boxes_hold_their_vectors_and_bound_their_scores():
    vectors = np.random.default_rng(7).standard_normal((5000, 3))
    tree, query = rtree.RTree(vectors), np.array([[1.0, -2.0, 0.5]])
    assert sorted(tree.order) == list(range(5000))
    least, greatest = (side[0] for side in tree.intervals(query))
    scores = tree.vectors @ query[0]
    for leaf in range(tree.levels[1]):
        own = scores[leaf * rtree.LEAF:(leaf + 1) * rtree.LEAF]
        assert least[leaf] <= own.min() and own.max() <= greatest[leaf]
    opened = []

    def score(leaf: int) -> tuple[np.ndarray, np.ndarray]:
        opened.append(leaf)
        own = slice(leaf * rtree.LEAF, (leaf + 1) * rtree.LEAF)
        return scores[own], tree.order[own]

    best = tree.best(least, greatest, 3, (-np.inf, np.inf), score)
    assert [b[0] for b in best] == sorted(scores, reverse=True)[:3]
    assert len(opened) < tree.levels[1] / 4
