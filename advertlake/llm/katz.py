"""A Katz back-off model of three words in a row, learnt from a corpus and applied to it.

The probability of a word after two others is its discounted share of what
followed them in training; three words never seen together fall back to the
probability after the last word alone, and this to the word's own, each time
with a weight that makes the probabilities after each context sum to one. A
text's first word has only the end of a text before it. Discounts follow Good and Turing. What discounting takes from single
words is the probability of the one unknown word.

The corpus is kept in blocks of word codes. A block asks for the counts of its
distinct words, pairs and triples, and later for the weights of its contexts,
single words first, as those of pairs build on them: questions
and answers are arrays, dealt by ranges of 64-bit word hashes. So a frequent
word or pair travels once per block, and no task or broadcast holds the model.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertlake.session import ship_package, work_dir

from .words import WordMap, raw_texts, word_chunks

# Tokens of a block, and keys that one task counts, about.
BLOCK_TOKENS = 2_500_000
KEYS = 2_000_000
END = np.uint64(xxhash.xxh3_64_intdigest(b""))
# Counts up to this are discounted.
DISCOUNTED = 5
SEEN_HERE = np.uint32(1 << 31)
ASKED = "kind string, part long, block string, keys binary, a binary, b binary"


def packed(values: np.ndarray, rising: bool = False) -> bytes:
    """Numbers as planes of their first, second, ... bytes, which compress well.

    Of ``rising`` numbers the steps are stored, whose high bytes are mostly zero.
    """
    if rising:
        values = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(planes: bytes, dtype: type, rising: bool = False) -> np.ndarray:
    values = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    return np.cumsum(values, dtype=dtype) if rising else values


def _mixed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of what stands before with a word added."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed = (mixed + word) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


class Block:
    """Documents as codes into the block's distinct word hashes; each ends with END."""

    fields = {"ids": "int64", "known_id": "int8", "held": "int8", "starts": "int64", "codes": "int32"}

    def __init__(self, **arrays: np.ndarray):
        self.__dict__ |= arrays

    def write(self, path: str) -> None:
        store, path = fs.FileSystem.from_uri(path)
        row = pa.table({k: pa.array([getattr(self, k).astype(t)]) for k, t in self.fields.items()} | {"words": [packed(self.words, rising=True)]})
        with store.open_output_stream(path) as out, pa.ipc.new_file(out, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
            file.write_table(row)

    @classmethod
    def read(cls, path: str) -> Block:
        store, path = fs.FileSystem.from_uri(path)
        with store.open_input_file(path) as file:
            row = pa.ipc.open_file(file).read_all()
        words = unpacked(row["words"][0].as_py(), np.uint64, rising=True)
        return cls(words=words, **{k: row[k].combine_chunks().values.to_numpy() for k in cls.fields})

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct pairs, the first token that ends each, and each token's pair."""
        before = np.empty_like(self.codes)
        before[1:] = self.codes[:-1]
        before[:1] = self.codes[-1:]  # documents begin after an END
        return np.unique(_mixed(self.words[before], self.words[self.codes]), return_index=True, return_inverse=True)

    def triples(self, pairs: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens other than first ones, and their triples as in ``pairs``, placed among these tokens."""
        later = np.ones(len(self.codes), bool)
        later[self.starts] = False
        later = np.flatnonzero(later)
        mixed = _mixed(pairs[pair[later - 1]], self.words[self.codes[later]])
        return later, *np.unique(mixed, return_index=True, return_inverse=True)

    def learnt(self) -> np.ndarray:
        """Whether each token is in a document to learn from."""
        return np.repeat(self.held == 0, np.diff(np.append(self.starts, len(self.codes))))


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """What is kept of counts 0 to DISCOUNTED, from how many items have each count from 1.

    Where too few items make the Good-Turing estimate useless, half a count is taken.
    """
    n = np.asarray(spectrum, float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        common = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        kept = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common)
    good = np.isfinite(kept) & (kept > 0) & (kept < 1)
    return np.concatenate([[0], np.where(good, kept, (r - 0.5) / r)])


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, kept[np.minimum(counts, DISCOUNTED)], 1.0)


def word_model(counts: np.ndarray, kept: np.ndarray, total: float, mass: float) -> np.ndarray:
    """Probability of words with these training counts; 0 is the one unknown word."""
    if mass >= total:  # nothing was discounted: room for one more token
        mass, total = total, total + 1
    return np.where(counts > 0, discounted(counts, kept), total - mass) / total


def _dealt(kind: str, block: str, keys: np.ndarray, parts: int, *values: np.ndarray) -> Iterator[tuple]:
    """Rows that carry sorted keys and their values to the parts that own them."""
    bits = parts.bit_length() - 1
    cuts = np.searchsorted(keys, np.array([p << 64 - bits for p in range(1, parts)], np.uint64)) if bits else np.empty(0, int)
    for part, at in enumerate(np.split(np.arange(len(keys)), cuts)):
        if len(at):
            own = slice(at[0], at[-1] + 1)
            yield kind, part, block, packed(keys[own], rising=True), *(packed(v[own]) for v in values), *[b""] * (2 - len(values))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["kind", "part", "block", "keys", "a", "b"])


def _joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    parts = [unpacked(p, dtype, rising=column == "keys") for p in table[column].to_pylist()]
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def _answers(table: pa.Table, kind: str, column: str, dtype: type) -> np.ndarray:
    """A block's answers of one kind, in the order of its sorted keys."""
    return _joined(table.filter(pc.equal(table["kind"], kind)).sort_by("part"), column, dtype)


def score_corpus(docs: DataFrame, held_out: Callable[[int | None], bool], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the model learnt from those not held out.

    Words are runs of other than ASCII white space, A-Z lower-cased; a text is
    its words and one end. Returns the id (long), ``held_out``, ``n_tokens``,
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score``
    (single words with one added to each count) and ``score``. Null texts are
    empty: an end alone. Repeated rows count and are scored each. Without
    training texts all tokens are the unknown word, of probability one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "katz")
    store_of, inner = fs.FileSystem.from_uri(folder)
    store_of.create_dir(inner, recursive=True)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, place = WordMap(xxhash.xxh3_64_intdigest, 1_000_000), f"{folder}/{uuid.uuid4().hex}"
        ids, held, starts, parts, size, number = [], [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            nonlocal size, number
            words, codes = np.unique(np.concatenate(parts), return_inverse=True)
            Block(
                ids=np.array([i or 0 for i in ids]), known_id=np.array([i is not None for i in ids]),
                held=np.array(held), starts=np.array(starts), words=words, codes=codes,
            ).write(name := f"{place}-{number}")
            row = pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size], pa.int64())], names=["block", "tokens"])
            number, size = number + 1, 0
            for part in (ids, held, starts, parts):
                part.clear()
            return row

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                ids.append(key)
                held.append(held_out(key))
                starts.append(size)
                for words in word_chunks(text.lower()):
                    parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                    size += len(words)
                parts.append(np.array([END]))
                size += 1
                if size >= BLOCK_TOKENS:
                    yield close()
        if ids:
            yield close()

    rows = docs.select(F.col(id_column).cast("long"), text_column)
    rows.mapInArrow(store, "block string, tokens long").write.parquet(f"{folder}-blocks")
    blocks = spark.read.parquet(f"{folder}-blocks")
    many, tokens = blocks.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    parts = 1 << (tokens // KEYS).bit_length()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                block = Block.read(name)
                learnt = block.learnt()
                counts = np.bincount(block.codes, learnt, len(block.words)).astype(np.uint32)
                yield _batch([*_dealt("words", name, block.words, parts, counts)])
                keys, _, pair = block.pairs()
                counts = np.bincount(pair, learnt, len(keys)).astype(np.uint32)
                yield _batch([*_dealt("pairs", name, keys, parts, counts)])
                later, keys, _, triple = block.triples(keys, pair)
                counts = np.bincount(triple, learnt[later], len(keys)).astype(np.uint32)
                yield _batch([*_dealt("triples", name, keys, parts, counts)])

    def count(asked: pa.Table) -> pa.Table:
        """Add up the blocks' counts; answer each, marking one block for every key."""
        kind, part = asked["kind"][0].as_py(), asked["part"][0].as_py()
        sizes = [len(k) // 8 for k in asked["keys"].to_pylist()]
        keys, first, which = np.unique(_joined(asked, "keys", np.uint64), return_index=True, return_inverse=True)
        totals = np.minimum(np.bincount(which, _joined(asked, "a", np.uint32)), 2**31 - 1).astype(np.uint32)
        answer = totals[which]
        answer[first] |= SEEN_HERE
        ends = np.cumsum(sizes)
        rows = [(kind, part, block, b"", packed(answer[e - n:e]), b"") for block, n, e in zip(asked["block"].to_pylist(), sizes, ends)]
        spectrum = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:]
        seen = totals > 0
        rows.append((f"{kind} table", part, "", packed(keys[seen], rising=True), packed(totals[seen]), np.append(spectrum, totals.sum(dtype=np.int64)).tobytes()))
        return pa.Table.from_batches([_batch(rows)])

    blocks.select("block").repartition(max(1, many)).mapInArrow(ask, ASKED).groupBy("kind", "part").applyInArrow(count, ASKED).write.partitionBy("kind").parquet(f"{folder}-counts")
    counted = spark.read.parquet(f"{folder}-counts").select("kind", "part", "block", "keys", "a", "b")

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.frombuffer(b, np.int64) for b in batch.column(1).to_pylist()], pa.list_(pa.int64()))], names=["kind", "n"])

    sums = [F.sum(F.col("n")[i]) for i in range(DISCOUNTED + 3)]
    found = counted.where("block = ''").select("kind", "b").mapInArrow(spectra, "kind string, n array<long>").groupBy("kind").agg(F.array(*sums)).collect()
    spectrum = {k: np.array(n) for k, n in found}
    of_words = spectrum.get("words table", np.zeros(DISCOUNTED + 3, np.int64))
    of_pairs = spectrum.get("pairs table", of_words)
    total, distinct = int(of_words[-1]), int(of_words[:-1].sum())
    of_triples = spectrum.get("triples table", np.zeros(DISCOUNTED + 3, np.int64))
    keep_words, keep_pairs, keep_triples = (discounts(n[:DISCOUNTED + 1]) for n in (of_words, of_pairs, of_triples))
    small = np.arange(1, DISCOUNTED + 1)
    mass = total - float((of_words[:DISCOUNTED] * small * (1 - keep_words[1:])).sum())

    def read(answers: pa.Table) -> tuple:
        """A block with its counts and word probabilities, and its pairs."""
        block = Block.read(answers["block"][0].as_py())
        counts = (_answers(answers, "words", "a", np.uint32) & ~SEEN_HERE).astype(np.int64)
        marked = _answers(answers, "pairs", "a", np.uint32)
        return block, counts, word_model(counts, keep_words, total, mass), block.pairs(), marked

    def ask_weights(answers: pa.Table) -> pa.Table:
        """For each context, what the pairs marked for this block add to its sums."""
        block, _, single, (_, first, _), marked = read(answers)
        pair_counts = (marked & ~SEEN_HERE).astype(np.int64)
        own = (marked >= SEEN_HERE) & (pair_counts > 0)
        context = block.codes[first - 1]
        kept = np.bincount(context[own], discounted(pair_counts[own], keep_pairs), len(block.words))
        below = np.bincount(context[own], single[block.codes[first[own]]], len(block.words))
        return pa.Table.from_batches([_batch([*_dealt("weights", answers["block"][0].as_py(), block.words, parts, kept, below)])])

    def weigh(asked: pa.Table) -> pa.Table:
        """Whole sums of each context, for every block that has it."""
        kind, part, sizes = asked["kind"][0].as_py(), asked["part"][0].as_py(), [len(k) // 8 for k in asked["keys"].to_pylist()]
        _, which = np.unique(_joined(asked, "keys", np.uint64), return_inverse=True)
        kept, below = (np.bincount(which, _joined(asked, c, np.float64))[which] for c in "ab")
        rows = [(kind, part, block, b"", packed(kept[e - n:e]), packed(below[e - n:e])) for block, n, e in zip(asked["block"].to_pylist(), sizes, np.cumsum(sizes))]
        return pa.Table.from_batches([_batch(rows)])

    answers = counted.where("block <> ''")
    asked = answers.where("kind <> 'triples'").groupBy("block").applyInArrow(ask_weights, ASKED)
    asked.groupBy("part").applyInArrow(weigh, ASKED).write.parquet(f"{folder}-weights")
    answers = answers.unionByName(spark.read.parquet(f"{folder}-weights"))

    def back_off(answers: pa.Table, kind: str, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of contexts with these counts, and what shorter contexts' probabilities are multiplied by."""
        kept, below = (_answers(answers, kind, c, np.float64) for c in "ab")
        size = np.where(kept >= counts - 1e-9, counts + 1.0, counts)  # nothing discounted: room for one more
        return np.maximum(size, 1), np.where(counts > 0, (size - kept) / np.maximum(size, 1) / np.maximum(1 - below, 1e-12), 1.0)

    def read_longer(answers: pa.Table) -> tuple:
        """A block with its word counts; its pairs with counts and probabilities; its triples."""
        block, counts, single, (keys, first, pair), marked = read(answers)
        pair_counts = (marked & ~SEEN_HERE).astype(np.int64)
        size, weight = back_off(answers, "weights", counts)
        context, word = block.codes[first - 1], block.codes[first]
        chance = np.where(pair_counts > 0, discounted(pair_counts, keep_pairs) / size[context], weight[context] * single[word])
        return block, counts, (keys, pair, pair_counts, chance), block.triples(keys, pair), _answers(answers, "triples", "a", np.uint32)

    def ask_pair_weights(answers: pa.Table) -> pa.Table:
        """For each pair as a context, what the triples marked for this block add to its sums."""
        block, _, (keys, pair, _, chance), (later, _, first, _), marked = read_longer(answers)
        triple_counts = (marked & ~SEEN_HERE).astype(np.int64)
        own = (marked >= SEEN_HERE) & (triple_counts > 0)
        last = later[first[own]]
        kept = np.bincount(pair[last - 1], discounted(triple_counts[own], keep_triples), len(keys))
        below = np.bincount(pair[last - 1], chance[pair[last]], len(keys))
        return pa.Table.from_batches([_batch([*_dealt("pair weights", answers["block"][0].as_py(), keys, parts, kept, below)])])

    pair_weights = answers.groupBy("block").applyInArrow(ask_pair_weights, ASKED).groupBy("part").applyInArrow(weigh, ASKED)

    def score(answers: pa.Table) -> pa.Table:
        block, counts, (_, pair, pair_counts, of_pair), (later, _, _, triple), marked = read_longer(answers)
        size, weight = back_off(answers, "pair weights", pair_counts)
        chance, context = of_pair[pair], pair[later - 1]
        triple_counts = (marked & ~SEEN_HERE).astype(np.int64)[triple]
        chance[later] = np.where(triple_counts > 0, discounted(triple_counts, keep_triples) / size[context], weight[context] * chance[later])
        each = counts[block.codes]

        def by_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, block.starts))

        base = np.log10((each + 1) / (total + distinct + 1))
        return pa.table(
            [pa.array(block.ids, mask=block.known_id == 0), pa.array(block.held == 1), by_text(np.ones(len(each), np.int64)), by_text((each > 0).astype(np.int64)),
             pa.array(np.full(len(block.ids), total)), by_text(base), by_text(np.log10(chance))],
            names=[id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    schema = f"`{id_column}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return answers.unionByName(pair_weights).groupBy("block").applyInArrow(score, schema)


def every_seventh(key: int | None) -> bool:
    """Whether crc32 of the id as text leaves 2 when divided by 7; null ids are learnt from."""
    return key is not None and zlib.crc32(str(key).encode()) % 7 == 2
