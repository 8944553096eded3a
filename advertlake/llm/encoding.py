"""Texts to token ids, word by word, with every word's ids remembered.

Both encoders give the ids that the tokenizers library gives for the whole
text. White space never lies inside a pre-token, so a text's ids are its
words' ids in order, and a word is encoded once for all its occurrences.
"""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

from .words import WordMap, word_chunks

# Letters of which lower-casing and byte mapping need no context, then ASCII marks except the apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from 256 upwards in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    Args:
        tokenizer_json: content of the tokenizer file.
        most_words: words remembered at once.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 900_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = self._splits_at_spaces(config)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pieces = WordMap(self._piece, most_words * 2 // 3)
        self.words = WordMap(self._word, most_words)
        chars = byte_characters()
        self.table = {c: "".join(chars[b] for b in chr(c).encode()) for c in range(256)}

    @staticmethod
    def _splits_at_spaces(config: dict) -> bool:
        """Whether the file lower-cases, drops white space and splits by SPLIT_PATTERN."""
        steps = [s["type"] for s in (config.get("normalizer") or {}).get("normalizers", [])]
        splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        return (
            steps == ["NFC", "Replace", "Lowercase"]
            and [s["type"] for s in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": SPLIT_PATTERN}
            and splits[0]["invert"]
            and not config.get("post_processor")
        )

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one pre-token, given in byte characters."""
        return [t.id for t in self.tokenizer.model.tokenize(piece)]

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word of any characters."""
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _piece(self, piece: str) -> bytes:
        return np.array(self.piece_ids(piece.translate(self.table)), self.dtype).tobytes()

    def _word(self, raw: bytes) -> bytes:
        word = raw.decode()
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            return np.array(self.word_ids(word), self.dtype).tobytes()
        letters, marks = plain.groups()
        return self.pieces[letters.lower()] + (self.pieces[marks] if marks else b"")

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of one UTF-8 text."""
        if not self.by_word:
            return np.array(self.word_ids(text.decode()), self.dtype)
        ids = b"".join(b"".join(map(self.words.__getitem__, words)) for words in word_chunks(text))
        return np.frombuffer(ids, self.dtype)


_ENCODERS: dict[tuple[type, str], WordEncoder] = {}


def shared_encoder(kind: type, tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that words stay remembered."""
    if (kind, tokenizer_json) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[kind, tokenizer_json] = kind(tokenizer_json)
    return _ENCODERS[kind, tokenizer_json]


def tokenizer_text(path: str) -> str:
    """Content of a tokenizer file, to hand to tasks; its size does not depend on the data."""
    with open(path, encoding="utf-8") as file:
        return file.read()
