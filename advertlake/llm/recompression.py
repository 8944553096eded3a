"""A run-length grammar of a sequence, built by recompression, and the extensions it answers.

Rounds alternate between two steps until one symbol is left. Block compression
names each stretch of one symbol by symbol and length; pair compression splits
the symbols into two sides and names each neighbouring pair of a left and a
right one. Names depend on the symbols alone, so equal stretches are parsed
alike except near their ends, and two positions are compared by a few symbols
a round.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Level(NamedTuple):
    """One round: the symbols, for each the number of its parent, and each parent's first symbol."""

    symbols: np.ndarray
    parents: np.ndarray
    firsts: np.ndarray
    blocks: bool


def _named(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers from 0 on."""
    return pd.factorize(keys)[0]


def _level(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> Level:
    return Level(symbols, np.cumsum(starts) - 1, np.append(np.flatnonzero(starts), len(symbols)), blocks)


def _sides(count: int, turn: int) -> np.ndarray:
    """A side for each symbol, dealt anew in every round."""
    mixed = (np.arange(count, dtype=np.uint64) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1


class Grammar:
    """The levels of a sequence of numbers from 0 on; its last symbol must occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        turn = 0
        while len(symbols) > 1:
            starts = np.append(True, symbols[1:] != symbols[:-1])
            if not starts.all():
                level = _level(symbols, starts, True)
                self.levels.append(level)
                symbols = _named(symbols[level.firsts[:-1]] * (len(symbols) + 1) + np.diff(level.firsts))
            count = int(symbols.max()) + 1
            left = _sides(count, turn)[symbols]
            rising, falling = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
            paired = rising if rising.sum() >= falling.sum() else falling
            turn += 1
            if paired.any():
                level = _level(symbols, np.append(True, ~paired), False)
                self.levels.append(level)
                firsts = level.firsts[:-1]
                second = np.where(np.diff(level.firsts) == 2, symbols[np.minimum(firsts + 1, len(symbols) - 1)] + 1, 0)
                symbols = _named(symbols[firsts] * (count + 1) + second)

    def extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for each pair of different positions."""
        x, y = a.copy(), b.copy()
        stopped = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for number, level in enumerate(self.levels):
            if not len(going):
                break
            u, v, differs = self._past_parent(level, x[going], y[going])
            x[going], y[going] = u, v
            stopped[going[differs]] = number
            going = going[~differs]
            x[going], y[going] = level.parents[x[going]], level.parents[y[going]]
        for number in range(int(stopped.max(initial=0)), 0, -1):
            level = self.levels[number - 1]
            down = np.flatnonzero(stopped >= number)
            u, v, sizes = level.firsts[x[down]], level.firsts[y[down]], np.diff(level.firsts)
            alike = np.minimum(sizes[x[down]], sizes[y[down]]) if level.blocks else 1
            step = np.where(level.symbols[u] == level.symbols[v], alike, 0)
            x[down], y[down] = u + step, v + step
        return x - a

    @staticmethod
    def _past_parent(level: Level, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both positions moved over equal symbols to where parents start, or to the first difference."""
        symbols, parents, firsts, blocks = level
        differs = symbols[u] != symbols[v]
        if blocks:
            left_u, left_v = firsts[parents[u] + 1] - u, firsts[parents[v] + 1] - v
            step = np.where(differs, 0, np.minimum(left_u, left_v))
            return u + step, v + step, differs | (left_u != left_v)
        u, v = u + ~differs, v + ~differs
        inside = ~differs & ((firsts[parents[u]] != u) | (firsts[parents[v]] != v))
        unequal = inside & (symbols[u] != symbols[v])
        step = inside & ~unequal
        return u + step, v + step, differs | unequal
