"""Splitting raw UTF-8 texts into words, and remembering what a word maps to.

Words are runs of bytes other than the six ASCII white-space ones, which is
what ``bytes.split`` gives. Work that depends on a word alone is done when it
is first met; a text then costs one dictionary look-up a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa

# Bytes of a text handled at once; longer texts are cut at white space.
CHUNK = 4_000_000
SPACE = re.compile(rb"[\x20\x09-\x0D]")


class WordMap(dict):
    """Results of ``compute`` by word; forgets all words when ``most`` are held.

    Forgetting bounds a worker's memory and changes no result.
    """

    def __init__(self, compute: Callable[[bytes], object], most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, word: bytes) -> object:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.compute(word)
        return found


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    if len(text) <= CHUNK:
        yield text.split()
        return
    at = 0
    while at < len(text):
        cut = SPACE.search(text, min(at + CHUNK, len(text)))
        to = cut.end() if cut else len(text)
        yield text[at:to].split()
        at = to
