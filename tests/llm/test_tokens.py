"""Encoders, token files and packing against the tokenizers library and whole round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from advertlake.llm import bpe, packing, token_files
from advertlake.session import work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "The cat's whiskers, 12 of them!", None, "", " \n\t ", "<|endoftext|> and <|ENDOFTEXT|>", "Étude über İstanbul ΑΣ Σ",
    "é a\x85b\x1cc 　 d", "日本語 한국어 ½ １２", "hahahahaha aaaaaaaaaaaaa", "x" * 3000, "word " * 9000, "The cat's whiskers, 12 of them!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 12, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return {i * 7 % 12: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs, expected):
    folder = f"{work_dir(spark, 'test_tokens')}/corpus"
    total = token_files.write_token_files(docs, folder, PATH, end_id=2)
    at = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = np.array([*expected[row.doc_id], 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert at == total


def test_token_files_of_no_documents(spark, docs):
    folder = f"{work_dir(spark, 'test_tokens')}/empty"
    assert token_files.write_token_files(docs.limit(0), folder, PATH) == 0
    assert token_files.read_token_files(spark, folder).count() == 0


def test_prefix_encoding_equals_the_library(docs, expected):
    tokenizer = Tokenizer.from_file(PATH)
    found = bpe.encode_and_decode(docs, PATH).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        ids = expected[row.doc_id]
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packed_documents_are_whole_and_gapless(docs, expected):
    rows = packing.pack_documents(docs, PATH, capacity=512).toPandas()
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*expected[doc], 1], "<u4")
        assert own.length.sum() == len(ids)
        assert [zlib.crc32(ids[s:s + n]) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length).tolist() == own.offset.tolist()
        assert own.length.sum() <= 512


def test_local_search_empties_a_sequence():
    # Best fit gives 6+4, 5+3, 3+3+2, 2: four sequences of 10 where three and a bit are needed.
    lengths = np.array([5, 5, 4, 4, 4, 3, 3, 2])
    place, _ = packing.pack_lengths(lengths, 10)
    assert np.bincount(place, lengths).max() <= 10
    assert len(set(place.tolist())) == 3
    start = np.array([0, 1, 2, 2, 3, 0, 1, 3])
    assert len(set(packing.improve(lengths, start, 10).tolist())) <= 4
    for start in ([0, 1, 2, 2, 3, 0, 1, 2], [0, 1, 0, 1, 2, 2, 3, 3], [0, 0, 1, 1, 2, 2, 3, 3]):
        assert len(set(packing.improve(lengths, np.array(start), 10).tolist())) == 3


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, from trying every placement."""
    def fits(left: list[int], spaces: tuple[int, ...]) -> bool:
        return not left or any(
            fits(left[1:], tuple(sorted((*spaces[:i], space - left[0], *spaces[i + 1:]))))
            for i, space in enumerate(spaces) if space >= left[0] and space not in spaces[:i]
        )

    many = 1
    while not fits(sorted(lengths, reverse=True), (capacity,) * many):
        many += 1
    return many


def test_local_search_beats_best_fit():
    """Made-up lengths, of which best fit alone places some in more sequences than needed."""
    draw, missed_before, missed = random.Random(1), 0, 0
    for _ in range(600):
        capacity = draw.choice([20, 50, 100])
        lengths = np.array([draw.randrange(1, capacity * 2 // 3) for _ in range(draw.randrange(4, 12))])
        fewest = fewest_sequences(lengths.tolist(), capacity)
        place, _ = packing.pack_lengths(lengths, capacity)
        assert np.bincount(place, lengths).max() <= capacity
        missed_before += len(set(packing.best_fit(lengths, capacity).tolist())) > fewest
        missed += len(set(place.tolist())) > fewest
    assert missed_before >= 5 and missed <= missed_before // 4
    many_short = np.ones(9000, np.int64)
    assert len(set(packing.improve(many_short, np.arange(9000) // 3000, 4096).tolist())) == 3
