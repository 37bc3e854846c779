"""Byte-pair merges for many short words at once.

Corpora hold millions of distinct words, most of them plain letters. Their
merges are applied to all words of a batch together: per step, every word
replaces its best-ranked pair, exactly as the one-word procedure does.
"""

from __future__ import annotations

import numpy as np

from pricelens.llm.bytesets import starts_of

NO_PAIR = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    return [chr(others.get(b, b)) for b in range(256)]


class PairRanks:
    """Rank of a pair of token ids among the merges, looked up for whole arrays."""

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        ranks = np.arange(len(keys), dtype=np.int32)
        self.levels, factor = [], 0x9E3779B1
        while len(keys):
            slots = self._slot(keys, factor)
            _, first = np.unique(slots, return_index=True)
            table_keys = np.zeros(1 << self.BITS, np.uint32)
            table_ranks = np.full(1 << self.BITS, NO_PAIR, np.int32)
            table_keys[slots[first]], table_ranks[slots[first]] = keys[first], ranks[first]
            self.levels.append((factor, table_keys, table_ranks))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)
            factor = (factor * 0x85EBCA6B | 1) & 0xFFFFFFFF

    def _slot(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys * np.uint32(factor)) >> np.uint32(32 - self.BITS)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        out = np.full(keys.shape, NO_PAIR, np.int32)
        for factor, table_keys, table_ranks in self.levels:
            slot = self._slot(keys, factor)
            np.copyto(out, table_ranks[slot], where=table_keys[slot] == keys)
        return out


class WordMerger:
    """Merges words given as bytes into token ids.

    ``model`` is the BPE part of a tokenizer definition with a byte-level
    vocabulary of fewer than 65,535 ids.
    """

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        if len(vocab) >= 0xFFFF:
            raise ValueError("the vocabulary has too many ids for 16-bit pairs")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.single = np.array([vocab[c] for c in byte_symbols()], np.int32)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.ranks = PairRanks(np.array([vocab[a] for a, _ in merges]), np.array([vocab[b] for _, b in merges]))

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:start + length]``, and ``n + 1`` offsets."""
        order = np.argsort(lengths, kind="stable")
        counts = np.zeros(len(lengths), np.int64)
        parts = []
        for some in np.array_split(order, max(1, len(order) // 20_000)):
            if len(some):
                ids, counts[some] = self._merge_group(data, starts[some], lengths[some])
                parts.append(ids)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        offsets = starts_of(counts)
        # Back from order of length to the words' own order.
        from_group = starts_of(counts[order])[:-1]
        out = np.empty(len(flat), np.uint32)
        target = np.repeat(offsets[:-1][order] - from_group, counts[order]) + np.arange(len(flat))
        out[target] = flat
        return out, offsets

    def _merge_group(self, data, starts, lengths):
        width, rows = int(lengths.max()), np.arange(len(lengths))
        column = np.arange(width)
        used = column < lengths[:, None]
        raw = data[np.minimum(starts[:, None] + column, len(data) - 1)]
        symbols = np.where(used, self.single[raw], 0xFFFF)
        symbols[rows, lengths - 1] = self.last[raw[rows, lengths - 1]]
        ranks = np.full(symbols.shape, NO_PAIR, np.int32)
        if width > 1:
            ranks[:, :-1] = self.ranks(symbols[:, :-1], symbols[:, 1:])
        done, left = np.full(symbols.shape, 0xFFFF, np.int32), rows
        while len(left):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(left)), at]
            active = best < NO_PAIR
            if not active.all():
                done[left[~active]] = symbols[~active]
                left, symbols, ranks, at, best = left[active], symbols[active], ranks[active], at[active], best[active]
                if not len(left):
                    break
            own = np.arange(len(left))
            shift = np.minimum(column + (column > at[:, None]), width - 1)
            last_pair = symbols[:, -1].copy()
            symbols = np.take_along_axis(symbols, shift, 1)
            ranks = np.take_along_axis(ranks, shift, 1)
            symbols[:, -1] = np.where(at == width - 1, last_pair, 0xFFFF)
            ranks[:, -1] = NO_PAIR
            symbols[own, at] = self.merged[best]
            following = np.minimum(at + 1, width - 1)
            ranks[own, at] = np.where(following > at, self.ranks(symbols[own, at], symbols[own, following]), NO_PAIR)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.ranks(symbols[inner, at[inner] - 1], symbols[inner, at[inner]])
        real = done != 0xFFFF
        return done[real], real.sum(1)
