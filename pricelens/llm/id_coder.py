"""Arithmetic coding of token ids in independent blocks.

A range coder is driven by a model that learns while it codes. The model
predicts the next id from the two ids before it (order 2) and from the one
before it (order 1), each by what followed last time; order 0 gives how common
small and large ids are. Their evidence is mixed by adding the counts of what
came true so far, overall and in the present situation.

Blocks start from an empty model, so each can be decoded alone, and many blocks
are coded side by side: every step codes one id of each block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048

# What can come true: the order-2 id, the order-1 id, or another id of a range.
# Per event, where its range starts and how many bits tell the ids in it apart.
EVENTS = 8
RANGE_START = np.array([0, 0, 0, 1 << 8, 1 << 11, 1 << 13, 1 << 14, 1 << 15])
RANGE_BITS = np.array([0, 0, 8, 11, 13, 13, 14, 15])
RANGE_EVENT = np.searchsorted(RANGE_START[2:], np.arange(1 << 16), "right") + 1

# Order 2 knows nothing, disagrees with order 1, or agrees with it.
SITUATIONS = 3

ORDER1_BITS, ORDER2_BITS = 10, 11

# The events' chances are whole numbers with this sum (in bits). They are
# brought up to date after every few steps, and older evidence is halved then.
CHANCE_BITS = 12
LEARN_EVERY = 32

# An interval has up to 48 bits and is widened by a 16-bit digit below 32.
WIDEST, NARROWEST = 1 << 48, 1 << 32


class MixingModel:
    """What is expected next in each of ``lanes`` blocks.

    Ids are kept with 1 added, so that 0 means none.
    """

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.order1 = np.zeros(lanes << ORDER1_BITS, np.uint16)
        self.order2 = np.zeros(lanes << ORDER2_BITS, np.uint16)
        self.counts = np.ones((lanes, SITUATIONS, EVENTS))
        self.last = self.before = np.zeros(lanes, np.int64)
        self.came_true = []
        self._weigh()

    def _weigh(self) -> None:
        """Give each event of each situation its part of all chances, at least one."""
        mixed = self.counts + self.counts.sum(1, keepdims=True) / 4
        ends = np.cumsum(mixed, 2)
        ends *= ((1 << CHANCE_BITS) - EVENTS) / ends[:, :, -1:]
        ends = ends.astype(np.int64) + np.arange(1, EVENTS + 1)
        ends[:, :, -1] = 1 << CHANCE_BITS
        self.starts = np.zeros_like(ends)
        self.starts[:, :, 1:] = ends[:, :, :-1]
        self.sizes = (ends - self.starts).ravel()
        self.starts = self.starts.ravel()

    def expect(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order-2 and order-1 ids, and where the present situation's chances start."""
        self.at1 = (self.lane << ORDER1_BITS) + ((self.last >> 16) & ((1 << ORDER1_BITS) - 1))
        self.at2 = (self.lane << ORDER2_BITS) + (((self.last ^ (self.before >> 3)) >> 14) & ((1 << ORDER2_BITS) - 1))
        second, first = self.order2.take(self.at2), self.order1.take(self.at1)
        situation = (second > 0).astype(np.int64) + ((second == first) & (second > 0))
        return second, first, (self.lane * SITUATIONS + situation) * EVENTS

    def learn(self, chance: np.ndarray, following: np.ndarray) -> None:
        """Take in the event that came true (its place among the chances) and the id."""
        self.order1[self.at1] = self.order2[self.at2] = following
        self.before, self.last = self.last, following * 0x9E3779B1
        self.came_true.append(chance)
        if len(self.came_true) == LEARN_EVERY:
            seen = np.bincount(np.concatenate(self.came_true), minlength=self.counts.size)
            self.counts = self.counts / 2 + seen.reshape(self.counts.shape)
            self.counts += 1 / 16
            self.came_true = []
            self._weigh()


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids below 65,535; returns all blocks' 16-bit digits, and per block the
    number of digits and the checksum of its ids."""
    lanes = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(lanes * BLOCK_IDS, np.int64)
    padded[:len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, BLOCK_IDS).T)
    model = MixingModel(lanes)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, WIDEST)
    room = 2 * BLOCK_IDS + 4
    digits, used = np.zeros(lanes * room, np.uint32), np.arange(lanes) * room
    for current in columns:
        second, first, situation = model.expect()
        following = current + 1
        event = np.where(following == second, 0, np.where(following == first, 1, RANGE_EVENT.take(current)))
        chance = situation + event
        unit = width >> CHANCE_BITS
        width = (unit * model.sizes.take(chance)) >> RANGE_BITS.take(event)
        low += unit * model.starts.take(chance) + width * np.where(event > 1, current - RANGE_START.take(event), 0)
        narrow = np.flatnonzero(width < NARROWEST)
        while len(narrow):  # digits that are settled, but for a carry, go out
            digits[used[narrow]] = low[narrow] >> 32
            used[narrow] += 1
            low[narrow] = (low[narrow] & 0xFFFFFFFF) << 16
            width[narrow] <<= 16
            narrow = narrow[width[narrow] < NARROWEST]
        model.learn(chance, following)
    for shift, mask in ((32, 0x1FFFF), (16, 0xFFFF), (0, 0xFFFF)):
        digits[used] = (low >> shift) & mask
        used += 1
    digits, used = digits.reshape(lanes, room), used - np.arange(lanes) * room
    for k in range(int(used.max(initial=0)) - 1, 0, -1):  # carries
        digits[:, k - 1] += digits[:, k] >> 16
    filled = np.arange(room) < used[:, None]
    sums = [zlib.crc32(ids[k:k + BLOCK_IDS].astype("<u4")) for k in range(0, len(ids), BLOCK_IDS)]
    return (digits & 0xFFFF).astype("<u2")[filled], used, np.array(sums, np.uint32)


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole part of ``a / b``: exact here, since quotients are below 2 ** 17, and
    faster than a division of whole numbers."""
    return (a / b).astype(np.int64)


def decode_ids(digits: np.ndarray, used: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids behind ``encode_ids``' results; damaged blocks raise ``ValueError``."""
    lanes = len(used)
    at = np.cumsum(used) - used
    digits = np.append(digits.astype(np.int64), np.zeros(4, np.int64))
    model = MixingModel(lanes)
    code, width = (digits[at] << 32) | (digits[at + 1] << 16) | digits[at + 2], np.full(lanes, WIDEST)
    at = at + 3
    columns = np.zeros((BLOCK_IDS, lanes), np.uint16)
    for k in range(BLOCK_IDS):
        second, first, situation = model.expect()
        unit = width >> CHANCE_BITS
        place = _quotient(code, unit)
        chance = situation
        for half in (4, 2, 1):
            chance = chance + half * (model.starts.take(chance + half) <= place)
        event = chance - situation
        bits = RANGE_BITS.take(event)
        width = (unit * model.sizes.take(chance)) >> bits
        code -= unit * model.starts.take(chance)
        inside = np.minimum(_quotient(code, width), (1 << bits) - 1)
        code -= width * inside
        narrow = np.flatnonzero(width < NARROWEST)
        while len(narrow):
            code[narrow] = (code[narrow] << 16) | digits.take(at[narrow], mode="clip")
            at[narrow] += 1
            width[narrow] <<= 16
            narrow = narrow[width[narrow] < NARROWEST]
        following = np.where(event == 0, second, np.where(event == 1, first, RANGE_START.take(event) + inside + 1)) & 0xFFFF
        columns[k] = following - 1
        model.learn(chance, following)
    ids = columns.T.reshape(-1)[:count].astype(np.uint32)
    for k, expected in enumerate(sums):
        if zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS].astype("<u4")) != expected:
            raise ValueError(f"block {k} does not match its checksum")
    return ids
