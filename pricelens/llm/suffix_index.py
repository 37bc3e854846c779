"""An index over the endings of many words, for search with one error.

The words are joined with a delimiter, and the text's suffixes are sorted. All
suffixes that start with some string are an interval of ranks. Putting one more
symbol in front of the string moves the interval to another one, which takes two
look-ups in the transformed text (the symbols before each suffix). Many
searches take each step together, as numpy arrays of intervals.
"""

from __future__ import annotations

import numpy as np

from pricelens.llm.bytesets import spans, starts_of


class SuffixIndex:
    """An index of distinct, non-empty words given as code points and offsets."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        size = len(points) + len(lengths)
        ends = offsets[1:] + np.arange(len(lengths))
        text = np.zeros(size, np.int64)  # 0 is the delimiter after each word
        inside = np.ones(size, bool)
        inside[ends] = False
        text[inside] = points
        self.alphabet, text = np.unique(text, return_inverse=True)
        self.size = size
        order = self._sorted_suffixes(text)
        before = text[order - 1]
        # Positions of each symbol in the transformed text, one symbol after the
        # other: the place of (symbol, rank) among them is the rank it moves to.
        self.keys = np.sort(before * (size + 1) + np.arange(size))
        self.before = before
        self.moved = np.empty(size, np.int64)
        self.moved[np.argsort(before, kind="stable")] = np.arange(size)
        # The first ranks are those of the delimiters. Each tells the word behind it.
        self.words = (np.searchsorted(ends, order[:len(lengths)]) + 1) % max(1, len(lengths))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Ranks of all rotations of the text, known for twice as many symbols in each round."""
        size, rank, known = len(text), text, 1
        while True:
            key = rank * (size + 1) + np.roll(rank, -known)
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(new) - 1
            known *= 2
            if new.all() or known >= 2 * size:
                return order

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """Code points as symbols of this index; -1 for those that no word has."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more symbol in front (empty for an unknown one)."""
        base = np.maximum(symbol, 0) * (self.size + 1)
        low, high = np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)
        return low, np.where(symbol < 0, low, high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(of, symbol, low, high)``: each interval's extensions by every symbol that occurs there."""
        pairs, of = np.unique(low * (self.size + 1) + high, return_inverse=True)
        one_low, one_high = pairs // (self.size + 1), pairs % (self.size + 1)
        lengths = one_high - one_low
        rank = np.repeat(one_low, lengths) + spans(lengths)
        owner, moved = np.repeat(np.arange(len(pairs)), lengths), self.moved[rank]
        order = np.argsort(owner * self.size + moved)
        owner, moved, symbol = owner[order], moved[order], self.before[rank][order]
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(symbol, prepend=-1) != 0))
        last = np.append(first[1:], len(owner)) - 1
        own_symbol, own_low, own_high = symbol[first], moved[first], moved[last] + 1 if len(last) else moved[:0]
        begins = np.searchsorted(owner[first], np.arange(len(pairs) + 1))
        counts = np.diff(begins)[of]
        at = np.repeat(begins[of], counts) + spans(counts)
        return np.repeat(np.arange(len(low)), counts), own_symbol[at], own_low[at], own_high[at]

    def one_error(self, points: np.ndarray, offsets: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)``: words that differ from a query by one inserted, deleted or replaced symbol.

        Each query's last ``exact`` symbols must match; the error is in front of
        them. A pair may come up more than once.
        """
        symbol = self.symbols(points)
        query = np.arange(len(offsets) - 1)
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.words), np.int64)
        left = np.diff(offsets)  # symbols of the query that are still to come
        state = (query, low, high, left)
        for step in range(int(exact.max()) if len(exact) else 0):
            query, low, high, left = state
            going = step < exact[query]
            low[going], high[going] = self.extend(low[going], high[going], symbol[offsets[query[going]] + left[going] - 1])
            left = left - going
            some = low < high
            state = tuple(x[some] for x in (query, low, high, left))
        wrong, found = [], []
        while len(state[0]) or wrong:
            # Searches with an error behind them go on exactly, then end at a delimiter.
            if wrong:
                query, low, high, left = (np.concatenate(x) for x in zip(*wrong))
                after = np.where(left > 0, symbol[np.maximum(offsets[query] + left - 1, 0)], 0) if len(symbol) else left * 0
                low, high = self.extend(low, high, after)
                done, some = (low < high) & (left == 0), (low < high) & (left > 0)
                found.append((query[done], self.words[low[done]]))
                wrong = [(query[some], low[some], high[some], left[some] - 1)] if some.any() else []
            query, low, high, left = state
            if not len(query):
                continue
            of, other, new_low, new_high = self.branches(low, high)
            ahead = np.where(left > 0, symbol[np.maximum(offsets[query] + left - 1, 0)], -2)
            letter = other > 0
            of, other, new_low, new_high = of[letter], other[letter], new_low[letter], new_high[letter]
            replaced = (left[of] > 0) & (other != ahead[of])
            wrong.append((query[of], new_low, new_high, left[of]))
            wrong.append((query[of][replaced], new_low[replaced], new_high[replaced], left[of][replaced] - 1))
            some = left > 0
            query, low, high, left, ahead = (x[some] for x in (query, low, high, left, ahead))
            wrong.append((query, low, high, left - 1))
            low, high = self.extend(low, high, ahead)
            some = low < high
            state = tuple(x[some] for x in (query, low, high, left - 1))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as one array of code points and the offsets into it."""
    return (np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64),
            starts_of(np.fromiter(map(len, words), np.int64, len(words))))
