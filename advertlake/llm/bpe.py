"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word there is exactly one token that can end its
encoding. An Aho-Corasick automaton over the vocabulary gives the tokens that
end at each position; of these the one holds that is compatible with the last
token of the prefix before it. Following the last tokens back from the end of
the word gives the ids, without replaying merges.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from advertlake.session import ship_package

from .encoding import WordEncoder, shared_encoder, tokenizer_text
from .words import raw_texts

# Distance of the character that marks a word's last byte from the plain one.
LAST = 0x400


class PrefixEncoder(WordEncoder):
    """WordEncoder whose ids come from the prefix table instead of the library's merges."""

    def __init__(self, tokenizer_json: str, most_words: int = 900_000):
        super().__init__(tokenizer_json, most_words)
        model = json.loads(tokenizer_json)["model"]
        if not self.by_word or model.get("end_of_word_suffix") != "</w>" or model.get("unk_token"):
            raise ValueError("the tokenizer file is not a lower-casing word-end BPE")
        self.special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        vocab = {self._marked(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[self._marked(left)], vocab[self._marked(right)]
            whole = vocab[self._marked(left + right)]
            self.merged.setdefault(pair, rank)
            self.parts.setdefault(whole, (*pair, rank))
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.edges: tuple[dict, dict] = {}, {}
        self.fits: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _marked(token: str) -> str:
        """Token text with its word end folded into the last character."""
        if not token.endswith("</w>") or token == "</w>":
            return token
        return token[:-5] + chr(ord(token[-5]) + LAST)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Pieces at one end of a token as it grows: each with the merge rank that absorbs it."""
        known = self.edges[side].get(token)
        if known is None:
            known, piece, absorbed = [], token, math.inf
            while True:
                known.append((piece, absorbed))
                if piece not in self.parts:
                    break
                *halves, absorbed = self.parts[piece]
                piece = halves[side]
            known.reverse()
            self.edges[side][token] = known
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joined text gives these two tokens.

        The seam is lost when, at some moment, the pieces that touch it can
        merge before either is absorbed on its own side. Of equal merges the
        leftmost comes first.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        ends, begins, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        fits = True
        while True:
            (a, a_rank), (b, b_rank) = ends[i], begins[j]
            rank = self.merged.get((a, b), math.inf)
            if rank < a_rank and rank <= b_rank:
                fits = False
                break
            if a_rank == b_rank == math.inf:
                break
            if a_rank <= b_rank:
                i += 1
            else:
                j += 1
        if len(self.fits) > 2_000_000:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def piece_ids(self, piece: str) -> list[int]:
        text = piece[:-1] + chr(ord(piece[-1]) + LAST)
        last = [-1] * (len(text) + 1)
        begin = [0] * (len(text) + 1)
        fits = self.fits
        for end, (length, token) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length]
            if end == length or (before >= 0 and (fits.get((before, token)) or self.compatible(before, token))):
                last[end], begin[end] = token, end - length
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = begin[at]
        return ids[::-1]

    def word_ids(self, word: str) -> list[int]:
        for text, token in self.special.items():
            if text in word:
                before, _, after = word.partition(text)
                return [*(self.word_ids(before) if before else []), token, *(self.word_ids(after) if after else [])]
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return [i for piece, _ in pieces for i in self.piece_ids(piece)]


    def decode(self, ids: np.ndarray, names: list[str]) -> bytes:
        """The text the library decodes ids to, special tokens kept, in UTF-8."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
        return " ".join(map(names.__getitem__, ids.tolist())).encode()


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (the tokens joined as the
    library joins them, in UTF-8). A null text is empty; every input row gives
    one output row, repeated rows and null ids included.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(PrefixEncoder, content.value)
        tokenizer = encoder.tokenizer
        names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        for batch in batches:
            counts, ids_hex, text_hex = [], [], []
            for text in raw_texts(batch.column(1)):
                ids = encoder.encode(text).astype("<u4")
                counts.append(len(ids))
                ids_hex.append(hashlib.sha256(ids).hexdigest())
                text_hex.append(hashlib.sha256(encoder.decode(ids, names)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(text_hex, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        digests, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
