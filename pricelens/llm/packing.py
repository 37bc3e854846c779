"""Packing of tokenised examples into training sequences of a fixed length.

Vector bin packing: each example has a size in several dimensions (tokens,
segments, loss-bearing tokens), and a sequence has a limit in each. The next
example for an open sequence is the one that fits and whose size vector has the
largest dot product with the room that is left, so that the dimensions fill up
together. When nothing fits whole, an example is cut to close the gap.

Every task packs the documents of its own input split, where their token ids
already are; no text and no id is shuffled. About 2 MB of text are packed at a
time. What remains of them goes into sequences of power-of-two lengths, which
need no padding.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.bytesets import sliced, starts_of
from pricelens.llm.tokens import encoder_for, share_tokenizer, tokenizer_path
from pricelens.sources.tables import read_table


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


# Examples among which the heuristic chooses at a time.
WINDOW = 2048


class Packer:
    """Places examples of one input split; ``sequences`` are lists of pieces
    ``(example, start, length)``."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.open: list[tuple[int, int, int]] = []
        self.room = self.limits.copy()

    def pack(self, tokens: np.ndarray, loss: np.ndarray):
        """Yield full sequences of these examples; the last one stays open.

        ``loss`` is the number of loss-bearing tokens at an example's end, as
        in a prompt that is followed by its answer.
        """
        for first in range(0, len(tokens), WINDOW):
            yield from self._window(tokens[first:first + WINDOW], loss[first:first + WINDOW], first)

    def _window(self, tokens, loss, base):
        left, start = tokens.astype(np.int64).copy(), np.zeros(len(tokens), np.int64)
        prompt = tokens - loss
        size = np.column_stack([left, np.ones(len(left)), loss]).astype(float)
        waiting = int((left > 0).sum())
        while waiting:
            fits = (size <= self.room).all(1) & (left > 0)
            if fits.any():
                score = np.where(fits, (size / self.limits) @ (self.room / self.limits), -1.0)
                k = int(score.argmax())
                take = int(left[k])
            else:
                # Cut the example with the most tokens left, as far as every limit allows.
                k = int(left.argmax())
                before_loss = max(0, int(prompt[k] - start[k]))
                take = int(min(left[k], self.room[0], before_loss + self.room[2])) if self.room[1] >= 1 else 0
            if take:
                bears = max(0, int(start[k] + take - max(prompt[k], start[k])))
                self.open.append((base + k, int(start[k]), take))
                self.room -= (take, 1, bears)
                start[k] += take
                left[k] -= take
                size[k, 0], size[k, 2] = left[k], size[k, 2] - bears
                waiting -= left[k] == 0
            if not take or self.room.min() < 1:
                yield self.close()

    def close(self) -> list[tuple[int, int, int]]:
        """End the open sequence and start the next one."""
        done, self.open, self.room = self.open, [], self.limits.copy()
        return done


def power_of_two_sequences(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Divide an underfilled sequence into sequences whose lengths are powers of two."""
    total, out, queue = sum(p[2] for p in pieces), [], list(reversed(pieces))
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out.append([])
        while room:
            example, start, length = queue.pop()
            take = min(length, room)
            out[-1].append((example, start, take))
            room -= take
            if take < length:
                queue.append((example, start + take, length - take))
    return out


PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   doc_id: str = "doc_id", text: str = "text", prompt_chars: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece of a document placed in a training sequence.

    Every id of every document (its text's ids, then ``end_id``) is in exactly
    one piece. ``sequence_id`` names the sequence, ``offset`` the place in it;
    the pieces of a sequence follow each other without a gap. Sequences hold
    ``limits.tokens`` ids except where another limit closed them or after about
    2 MB of text, which gives power-of-two lengths.

    ``prompt_chars`` names a column with the number of leading characters that
    bear no loss (null: none); without it every token bears loss. A null or
    empty text is the end id alone. ``ids`` holds the piece's ids as
    little-endian 32-bit integers, or null if ``with_ids`` is false.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    kind = docs.schema[doc_id].dataType

    def place(batches):
        encoder, packer = encoder_for(shared.value), Packer(limits)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in sliced(batch, text, 2 << 20):
                ids, offsets = encoder.encode(part.column(1), end_id)
                lengths = np.diff(offsets)
                loss = lengths
                if prompt_chars:
                    heads = [(t or "")[:n or 0] for t, n in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                    loss = np.maximum(lengths - encoder.counts(pa.array(heads, pa.string())), 1)
                done = list(packer.pack(lengths, loss))
                # The open sequence ends with the ids at hand, which are not kept.
                done += power_of_two_sequences(packer.close())
                yield _rows(part.column(0), ids, offsets, done, number, with_ids)
                number += len(done)

    columns = [doc_id, text] + ([prompt_chars] if prompt_chars else [])
    return docs.select(*columns).mapInArrow(place, f"`{doc_id}` {kind.simpleString()}, {PIECES}")


def _rows(names: pa.Array, ids: np.ndarray, offsets: np.ndarray, done: list, number: int,
          with_ids: bool) -> pa.RecordBatch:
    flat = np.array([p for sequence in done for p in sequence], np.int64).reshape(-1, 3)
    sizes = np.array([len(s) for s in done], np.int64)
    sequence = np.repeat(np.arange(len(done)), sizes)
    before = starts_of(flat[:, 2])[:-1]
    first = before[starts_of(sizes)[:-1]] if len(done) else before
    raw = ids.astype("<u4").view(np.uint8)
    begin = (offsets[flat[:, 0]] + flat[:, 1]) * 4
    parts = [raw[a:a + 4 * n] for a, n in zip(begin, flat[:, 2])]
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(flat[:, 0])), pa.array(flat[:, 1]), pa.array(flat[:, 2]),
         pa.array([zlib.crc32(p) for p in parts], pa.int64()),
         pa.array(np.diff(offsets)[flat[:, 0]]), pa.array(number + sequence),
         pa.array(before - first[sequence]),
         pa.array([p.tobytes() for p in parts] if with_ids else [None] * len(parts), pa.binary())],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                          end_id=2, with_ids=False)
