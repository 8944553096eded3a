"""Toxicity of texts, scored after undoing disguised spellings.

A disguised word is read as the output of a noisy channel that replaced
letters by look-alikes, repeated them or put marks between them. The Viterbi
path through the lattice of its possible letters, under a character language
model, restores it. A text is as toxic as its most telling word: words are
weighed by how much more often their character sequences stand in toxic texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.session import broadcast_if_small, ship_package

from .words import WordMap, raw_texts, word_chunks

# Letters that a digit or mark can stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
CHANGED, DROPPED, KEPT = math.log(0.2), math.log(0.05), math.log(0.7)
PLAIN = re.compile(r"[^\W_]+")
# What can hide a word: a look-alike, a doubled letter, or a mark between letters.
DISGUISED = re.compile(r"[\d@$!|+(€£]|([^\W\d_])\1|[^\W_][\W_]+[^\W_]")
# A single character with any marks around it, and three or more of them between white space.
SINGLE = rb"(?:[!-/:-@\[-`{-~]*+[0-9A-Za-z\xC0-\xFF][\x80-\xBF]*+[!-/:-@\[-`{-~]*+|[@$!|+(])"
SPELLED_OUT = re.compile(rb"(?<!\S)(?:" + SINGLE + rb"\s++){2,}" + SINGLE + rb"(?!\S)")
FEATURE = 5
# Letters that the character model looks at together.
ORDER = 5
START = "^" * (ORDER - 1)
# Repeats of a mark that stands for no letter; they hide no more than one of it does.
REPEATED = re.compile(rf"([^\w{re.escape(''.join(LOOK_ALIKES))}]|_)\1+")
REPEATED_LETTER = re.compile(r"(.)\1+", re.DOTALL)
# Words whose bounds a task holds, words bounded at once, and bytes of texts whose words are met together.
MET, AT_ONCE, GROUP = 200_000, 20_000, 400_000
# Characters decoded at once; longer runs are decoded in parts that overlap.
PART, OVERLAP = 5000, 500


class CharacterModel:
    """Sequences of up to ORDER characters in words, the longer interpolated with the shorter."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.shares = WordMap(self._share, 100_000)
        self.logs = WordMap(lambda gram: math.log(self._share(gram)), 200_000)

    @staticmethod
    def grams(words: Counter) -> Counter:
        """How often each sequence stands in words that are counted; their starts and ends are marked."""
        found: Counter = Counter()
        if not words:
            return found
        text = "".join(f"{START}{word}$" for word in words)
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        often = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(START) + len(word) + 1 for word in words])
        ends = np.flatnonzero(letters != ord("^"))
        codes = np.zeros(len(letters), np.int64)
        for n in range(1, ORDER + 1):
            codes[1:] = codes[:-1].copy()
            encoded = pa.array(codes << 21 | letters).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)
            counts = np.bincount(codes[ends], often[ends], len(encoded.dictionary)).astype(np.int64)
            last = np.zeros(len(counts), np.int64)
            last[codes[ends]] = ends
            for gram in np.flatnonzero(counts):
                found[text[last[gram] + 1 - n:last[gram] + 1]] = int(counts[gram])
        return found

    def _share(self, gram: str) -> float:
        """Probability of a sequence's last letter after the ones before it."""
        before = gram[:-1]
        shorter = self.shares[gram[1:]] if before else 1e-4
        return (self.counts.get(gram, 0) + 5 * shorter) / (self.counts.get(f"after {before}" if before else "total", 0) + 5)

    @classmethod
    def train(cls, grams: Counter) -> CharacterModel:
        counts: Counter = Counter(grams)
        for gram, n in grams.items():
            counts["total" if len(gram) == 1 else f"after {gram[:-1]}"] += n
        return cls(dict(counts))


def restore(run: str, model: CharacterModel) -> str:
    """Most probable undisguised spelling of a lower-case run of characters, as words.

    A state of the lattice is the last letters written; each character is kept,
    replaced by a letter it looks like, or dropped as a repeat or mark. A mark
    may also end a word. Letters are linked to those before them, and written
    out once all paths share them, so time and memory stay linear.
    """
    settled: list[str] = []

    def write(link: tuple | None) -> None:
        letters = []
        while link:
            link, letter = link
            letters.append(letter)
        settled.extend(reversed(letters))

    logs, state, at = model.logs, START, 0
    while True:
        # On a single path, letters that repeat nothing are kept.
        start, last = at, state[-1]
        while at < len(run) and (char := run[at]) != last and char.isalpha():
            at, last = at + 1, char
        if at > start:
            settled.append(run[start:at])
            state = (state + run[max(start, at - len(START)):at])[-len(START):]
        if at == len(run):
            return "".join(settled)
        before = run[at - 1] if at else ""
        paths: dict[str, tuple[float, tuple | None]] = {state: (0.0, None)}
        while at < len(run):
            char, then = run[at], {}
            at += 1
            mark = not char.isalnum()
            choices = [] if mark else [(char, KEPT)]
            if char in LOOK_ALIKES:
                choices = [(c, CHANGED) for c in LOOK_ALIKES[char]] + choices
            drop = 0.0 if mark and char == before else DROPPED  # a mark's repeats count once
            for state, (score, link) in paths.items():
                for c, cost in choices:
                    gram = state + c
                    key, value = gram[1:], score + cost + logs[gram]
                    if key not in then or value > then[key][0]:
                        then[key] = value, (link, c)
                if (mark or char == before or char == state[-1]) and (state not in then or score + drop > then[state][0]):
                    then[state] = score + drop, link
                if mark and state != START:
                    value = score + KEPT + logs[state + "$"]
                    if START not in then or value > then[START][0]:
                        then[START] = value, (link, " ")
            paths, before = then, char
            if len(paths) == 1:
                break
        else:
            ends = {state: score + (logs[state + "$"] if state != START else 0.0) for state, (score, _) in paths.items()}
            write(paths[max(ends, key=ends.get)][1])
            return "".join(settled)
        state, (_, link) = paths.popitem()
        write(link)


def plain_words(raw: bytes, model: CharacterModel) -> list[str]:
    """The words of a run without white space, in lower case and without marks, restored where disguised."""
    run = raw.decode(errors="replace").lower()
    if not DISGUISED.search(run):
        return PLAIN.findall(run)
    run = REPEATED.sub(r"\1", run)
    parts = (run[at:at + PART] for at in range(0, max(1, len(run) - OVERLAP), PART - OVERLAP))
    return [word for part in parts for word in restore(part, model).split()]


def features(words: list[str]) -> set[str]:
    """Character sequences of words with their ends marked, and the whole words."""
    texts = [f"^{word}$" for word in words]
    return {*texts, *(text[i:i + FEATURE] for text in texts for i in range(len(text) - FEATURE + 1))}


def spelled_out(text: bytes) -> Iterator[bytes]:
    """Words written character by character, joined."""
    for found in SPELLED_OUT.finditer(text):
        yield b"".join(found.group().split())


def letters_of(raw: bytes) -> str:
    """A run in lower case without marks."""
    return "".join(PLAIN.findall(raw.decode(errors="replace").lower()))


class Bounds:
    """Upper bounds of words' weights, for many words at once.

    A word of letters alone is restored by dropping some of its repeats, so without repeats it shares
    its sequences with every reading. Their highest weights stand in hashed cells; collisions only raise a bound.
    """

    CELLS = 21

    def __init__(self, weights: dict[str, float]):
        self.kinds = np.zeros(0x110000, np.uint8)  # of characters met: 4, with 1 for letters and digits and 2 for look-alikes
        alone = {f: REPEATED_LETTER.sub(r"\1", f) for f in weights}
        self.repeats = max((weights[f] for f, short in alone.items() if len(short) < 3), default=0.0)
        self.factors = np.random.default_rng(0).integers(1, 2**63, max([FEATURE, *map(len, alone.values())]) + 1, np.uint64) | np.uint64(1)
        self.highest = np.zeros(1 << self.CELLS)
        by_length: dict[int, list[str]] = {}
        for feature, short in alone.items():
            by_length.setdefault(len(short), []).append(feature)
        for length, found in by_length.items():
            letters = np.frombuffer("".join(alone[f] for f in found).encode("utf-32-le"), np.uint32).reshape(-1, length)
            hashes = (letters * self.factors[:length]).sum(axis=1, dtype=np.uint64)
            np.maximum.at(self.highest, self._cells(hashes), [weights[f] for f in found])

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.CELLS)).astype(np.int64)

    def of(self, words: list[bytes]) -> tuple[list[float], list[str]]:
        """Each word's bound, infinite where only the lattice tells, and its letters and digits."""
        codes = np.frombuffer((b"\n".join(words) + b"\n").decode(errors="replace").lower().encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        if not kinds.all():
            for code in set(codes[kinds == 0].tolist()):
                char = chr(code)
                self.kinds[code] = 4 + bool(PLAIN.match(char)) + 2 * bool(DISGUISED.match(char))
            kinds = self.kinds[codes]
        ends = codes == ord("\n")
        word = np.cumsum(ends) - ends
        written = kinds & 1 == 1
        unclear = np.bincount(word[kinds & 2 == 2], minlength=len(words)) > 0
        at = np.flatnonzero(written)
        unclear[word[at[1:]][(np.diff(at) > 1) & (word[at[1:]] == word[at[:-1]])]] = True  # marks between letters
        letters = codes[written | ends]
        texts = letters.tobytes().decode("utf-32-le").split("\n")[:-1]

        same = np.flatnonzero((letters[1:] == letters[:-1]) & (letters[1:] != ord("\n"))) + 1
        of_letters = word[written | ends]
        repeats = np.bincount(of_letters[same], minlength=len(words)) > 0
        letters, of_letters = np.delete(letters, same), np.delete(of_letters, same)
        # Each word as ^word$, one after another.
        sizes = np.bincount(of_letters, minlength=len(words)) + 1
        starts = np.cumsum(sizes) - sizes
        marked = np.full(int(sizes.sum()) + FEATURE, ord("^"), np.uint64)
        inside = np.ones(len(marked), bool)
        inside[starts] = inside[-FEATURE:] = False
        marked[inside] = np.where(letters == ord("\n"), ord("$"), letters)
        size = len(marked) - FEATURE
        place = np.minimum(np.arange(size) - np.repeat(starts, sizes), len(self.factors) - 1)
        bounds = self.highest[self._cells(np.add.reduceat(marked[:size] * self.factors[place], starts))]
        hashes = marked[:size] * self.factors[0]
        for n in range(1, FEATURE):
            hashes = hashes + marked[n:size + n] * self.factors[n]
            if n > 1:
                bounds = np.maximum(bounds, np.maximum.reduceat(self.highest[self._cells(hashes)], starts))
        bounds[repeats] = np.maximum(bounds[repeats], self.repeats)
        bounds[unclear] = np.inf
        return bounds.tolist(), texts


class ToxicWords:
    """Weights of character sequences, and how a text's highest weight becomes a probability."""

    def __init__(self, weights: dict[str, float], model: CharacterModel, slope: float = 1.0, middle: float = 0.0):
        self.weights, self.model, self.slope, self.middle = weights, model, slope, middle
        self.whole = {f[1:-1]: weight for f, weight in weights.items() if f[0] == "^" and f[-1] == "$"}
        self.longest = max(map(len, self.whole), default=0)
        # What a telling word can begin with when white space cuts it, and the highest weight this can lead to.
        self.beginnings: dict[str, float] = {}
        for word, weight in self.whole.items():
            for i in range(1, len(word)):
                self.beginnings[word[:i]] = max(weight, self.beginnings.get(word[:i], self.whole.get(word[:i], 0.0)))
        self.bounds = Bounds(weights)
        self.met: dict[bytes, tuple[float, str]] = {}
        self.exact = WordMap(self._weight, 50_000)
        self.joined = WordMap(lambda run: restore(run, model), 20_000)

    def _weight(self, raw: bytes) -> float:
        return max(map(self.weights.get, features(plain_words(raw, self.model)) & self.weights.keys()), default=0.0)

    def _meet(self, words: list[bytes]) -> None:
        """Hold the bounds and letters of all these words; a space stands for more letters than telling words have."""
        new = [word for word in set(words) if word not in self.met]
        if len(self.met) + len(new) > MET:
            self.met.clear()
            new = list(set(words))
        for at in range(0, len(new), AT_ONCE):
            part = new[at:at + AT_ONCE]
            bounds, texts = self.bounds.of(part)
            self.met.update(zip(part, zip(bounds, (text if len(text) <= self.longest else " " for text in texts))))

    def _cut_words(self, pieces: list[str], least: float) -> float:
        """The highest weight over ``least`` of words that white space cuts into pieces.

        The lattice decides whether the space is a mark to drop or ends a word.
        """
        reach = self.beginnings.get
        for at, piece in enumerate(pieces):
            to = at + 1
            while reach(piece, 0.0) > least and to < len(pieces):
                piece, to = piece + pieces[to], to + 1
                if self.whole.get(piece, 0.0) > least and self.joined[" ".join(pieces[at:to])] == piece:
                    least = self.whole[piece]
        return least

    def weight(self, text: bytes) -> float:
        """The highest weight of any word, spelled-out and cut ones included."""
        most, before = max(map(self._weight, spelled_out(text)), default=0.0), []
        for words in word_chunks(text):
            self._meet(words)
            known = [self.met[word] for word in words]
            likely = {word: bound for word, (bound, _) in zip(words, known) if bound > most}
            for word in sorted(likely, key=likely.get, reverse=True):
                if likely[word] <= most:
                    break
                most = max(most, self.exact[word])
            pieces = [letters for _, letters in known]
            most = self._cut_words(before + pieces, most)
            before = pieces[-FEATURE:]
        return most

    def all_weights(self, texts: Iterable[bytes]) -> Iterator[float]:
        """The weight of each text; the words of several texts are met at once."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP:
                yield from self._group_weights(group)
                group, size = [], 0
        yield from self._group_weights(group)

    def _group_weights(self, texts: list[bytes]) -> Iterator[float]:
        self._meet(b" ".join(text for text in texts if len(text) < GROUP).split())
        return map(self.weight, texts)

    def scores(self, texts: Iterable[bytes]) -> list[float]:
        return [1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * (w - self.middle))))) for w in self.all_weights(texts)]

    def score(self, text: bytes) -> float:
        return self.scores([text])[0]


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every text that has a label, with it."""
    known = labels.where("toxic is not null and id is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    return docs.join(broadcast_if_small(known), "id").select("toxic", "text")


def train(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Fit on columns ``id``, ``text`` and ``id``, ``toxic`` (0 or 1), with all labelled texts.

    A sequence's weight is the log ratio of the shares of toxic and other
    texts that hold it. Only counts reach the driver.
    """
    ship_package(docs.sparkSession)
    # On disk, as Python workers need the memory.
    labelled = labelled_texts(docs, labels).persist(StorageLevel.DISK_ONLY)

    def plain(seen: Counter) -> Counter:
        written: Counter = Counter()
        for raw, n in seen.items():
            runs = PLAIN.findall(raw.decode(errors="replace").lower())
            if len(runs) == 1 and (runs[0].isalpha() or runs[0].isdigit()):  # written as it is meant
                written[runs[0]] += n
        seen.clear()
        return CharacterModel.grams(written)

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter = Counter()
        seen: Counter = Counter()
        for batch in batches:
            for text in raw_texts(batch.column(1)):
                seen.update({w for words in word_chunks(text) for w in words})
                if len(seen) > MET:
                    grams.update(plain(seen))
        grams.update(plain(seen))
        yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(grams.values(), pa.int64())], names=["gram", "n"])

    counted = labelled.mapInArrow(letters, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 2")
    model = CharacterModel.train(Counter({r.gram: r.n for r in counted.orderBy(F.desc("n"), "gram").limit(100_000).collect()}))

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordMap(lambda raw: features(plain_words(raw, model)), 40_000)
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                own: set[str] = set()
                for words in word_chunks(text):
                    own.update(*map(known.__getitem__, set(words)))
                counts[bool(toxic)].update(own)
                if len(counts[0]) + len(counts[1]) > 400_000:
                    yield from rows(counts)
        yield from rows(counts)

    def rows(counts: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in counts)], names=["feature", "clean", "toxic"]
        )
        for c in counts:
            c.clear()

    clean, toxic = labelled.agg(F.count(F.when(F.col("toxic") == 0, 1)), F.count(F.when(F.col("toxic") != 0, 1))).first()
    ratio = F.log((F.col("toxic") + 0.25) * (clean + 1) / ((F.col("clean") + 0.25) * (toxic + 1)))
    telling = (
        labelled.mapInArrow(holding, "feature string, clean long, toxic long").groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where((F.col("toxic") > 1) & (ratio > 1))
    )
    found = telling.orderBy(ratio.desc(), "feature").limit(200_000).collect()

    def weight(t: int, c: int) -> float:
        return math.log((t + 0.25) * (clean + 1) / ((c + 0.25) * (toxic + 1)))

    weights = {r.feature: weight(r.toxic, r.clean) for r in found}
    # No text may speak for its own words: they count as if it had not been seen.
    without = (
        {r.feature: weight(r.toxic, max(0, r.clean - 1)) for r in found},
        {r.feature: weight(r.toxic - 1, r.clean) for r in found},
    )

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [ToxicWords(w, model) for w in without]
        for batch in batches:
            labels = batch.column(0).to_pylist()
            texts: tuple[list[bytes], list[bytes]] = [], []
            for y, text in zip(labels, raw_texts(batch.column(1))):
                texts[bool(y)].append(text)
            weighed = [side.all_weights(own) for side, own in zip(sides, texts)]
            most = [next(weighed[bool(y)]) for y in labels]
            yield pa.RecordBatch.from_arrays([pa.array([bool(y) for y in labels]), pa.array(most, pa.float64())], names=["toxic", "weight"])

    # A row for each different weight, of which there are no more than telling sequences.
    by_weight = labelled.mapInArrow(highest, "toxic boolean, weight double").groupBy("weight").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    fitted = np.array(by_weight.collect(), np.float64).reshape(-1, 3)
    labelled.unpersist()
    return ToxicWords(weights, model, *logistic(*fitted.T))


def logistic(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the curve from a weight to a probability of the label.

    ``toxic`` and ``clean`` count the texts of each different weight ``x``.

    The middle is the weight that splits the labels best, halfway to the next;
    the slope makes a score of 0.9 at a quarter of the way to the highest.
    """
    if not toxic.sum() or not clean.sum():
        return 1.0, 30.0
    order = np.argsort(x)
    x, toxic, clean = x[order], toxic[order], clean[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    cut = int(np.argmin(errors))
    middle = (x[max(0, cut - 1)] + x[min(cut, len(x) - 1)]) / 2
    return 2.2 / max(0.05, (x[-1] - middle) / 4), float(middle)


def score_texts(docs: DataFrame, model: ToxicWords, least: float = 0.7) -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``predicted`` (1 from ``least`` up) for every row of ``id``, ``text``.

    Null texts are empty and score lowest. Repeated rows are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.model.counts, model.slope, model.middle))
    kind = docs.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, counts, slope, middle = shared.value
        own = ToxicWords(weights, CharacterModel(counts), slope, middle)
        for batch in batches:
            scores = own.scores(raw_texts(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= least) for s in scores], pa.int32())], names=["id", "score", "predicted"]
            )

    return docs.select("id", "text").mapInArrow(score, f"id {kind}, score double, predicted int")


def held_out(column: str) -> Column:
    """Whether a row's label is kept for testing: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))
