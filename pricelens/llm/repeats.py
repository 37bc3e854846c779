"""Removal of passages that an earlier document has already.

Two documents share a string of ``WIDTH`` bytes exactly if their suffixes that
start there are neighbours in the sorted order of all suffixes, with so long a
common prefix. The order is built column by column for many documents at once:
each round puts one more symbol in front of every document's suffix and
re-sorts by that symbol alone, which keeps the order of the rounds before.

Sorting every suffix of a corpus is not needed. Each string of ``WIDTH`` bytes
contains an anchor, its ``GRAM`` bytes with the least hash, and equal strings
contain equal anchors. It also reaches ``GRAM`` bytes beyond its anchor on one
side at least. Only the surroundings of anchors that several documents share
together with such a side are sorted, next to those with the same anchor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.bytesets import sliced, text_buffer
from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table

WIDTH = 50
GRAM = 16
REACH = WIDTH - GRAM  # bytes that a string can start before its anchor
CONTEXT = WIDTH + REACH

# Bits of the table of shared anchors. Its size is fixed (32 MB); when it fills
# up, more anchors are looked at in vain, and the result stays the same.
TABLE_BITS = 28

# Bits of a hash by which anchors are counted, and those that name the range of
# hashes that is counted together.
SLOT_BITS = 36
RANGE_BITS = 10

# Surroundings that are sorted together.
SORTED_ROWS = 200_000


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high and low bits depend on all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Position, hash and text number of the anchors of a buffer of texts.

    The fourth result has two columns: the hash of each anchor with the ``GRAM``
    bytes before it, and with those after it (0 where the text does not reach).
    The last one has the least hash in the string that starts at each byte.
    """
    none = np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return none, none.astype(np.uint64), none, np.zeros((0, 2), np.uint64), none.astype(np.uint64)
    hashes, factor, span = data.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while span < GRAM:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor & 0xFFFFFFFFFFFFFFFF, span * 2
    double = _mixed(hashes[:-GRAM] * np.uint64(factor) + hashes[GRAM:])
    hashes = _mixed(hashes)
    least = _slide(hashes, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    reached = _slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)
    at = np.flatnonzero(reached == hashes)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + GRAM <= offsets[text + 1]
    at, text = at[inside], text[inside]
    sides = np.zeros((len(at), 2), np.uint64)
    for side, begin in enumerate((at - GRAM, at)):
        fits = (begin >= offsets[text]) & (begin + 2 * GRAM <= offsets[text + 1])
        sides[fits, side] = double[begin[fits]]
    return at, hashes[at], text, sides, least


def own_strings(at: np.ndarray, hashes: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far before its start an anchor's nearest and furthest strings start."""
    nearest, furthest = np.full(len(at), REACH, np.int64), np.zeros(len(at), np.int64)
    for back in range(REACH + 1):
        start = at - back
        own = (start >= 0) & (start < len(least))
        own[own] = least[start[own]] == hashes[own]
        furthest[own] = back
        np.minimum(nearest, back, out=nearest, where=own)
    return nearest, furthest


def shared_anchor_table(docs: DataFrame, text: str) -> np.ndarray:
    """A bit table of the anchors, with a side, that more than one document has.

    Hashes travel as the sorted gaps between them, which takes about two bytes
    for each.
    """
    low_bits = SLOT_BITS - RANGE_BITS

    def slots(batches):
        for part in (part for batch in batches for part in sliced(batch, text)):
            _, _, doc, sides, _ = anchors(*text_buffer(part.column(0)))
            sides, doc = sides.ravel(), np.repeat(doc, 2)
            slot = (sides >> np.uint64(64 - SLOT_BITS)).astype(np.int64)[sides != 0]
            # Once for each document, and no more than twice: that is shared.
            slot = np.unique(slot << 27 | doc[sides != 0]) >> 27
            slot = slot[np.append(np.ones(min(2, len(slot)), bool), slot[2:] != slot[:-2])]
            number = slot >> low_bits
            begins = np.flatnonzero(np.diff(number, prepend=-1))
            gaps = np.diff(slot, prepend=0)
            gaps[begins] = slot[begins] & ((1 << low_bits) - 1)
            # All lowest bytes first, all highest ones last: the latter are mostly zeros.
            packed = [g.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for g in np.split(gaps, begins[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(number[begins], pa.int32()), pa.array(packed[:len(begins)], pa.binary())],
                                             ["range", "gaps"])

    def shared_ones(held):
        slot = np.sort(np.concatenate(held))
        bits = np.zeros(1 << (TABLE_BITS - RANGE_BITS), bool)
        bits[slot[1:][slot[1:] == slot[:-1]] >> (SLOT_BITS - TABLE_BITS)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def count(batches):
        now, held = None, []
        for batch in batches:
            for number, gaps in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != now and held:
                    yield pa.RecordBatch.from_pydict({"range": pa.array([now], pa.int32()), "bits": [shared_ones(held)]})
                    held = []
                now = number
                held.append(np.cumsum(np.frombuffer(gaps, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64))
        if held:
            yield pa.RecordBatch.from_pydict({"range": pa.array([now], pa.int32()), "bits": [shared_ones(held)]})

    counted = docs.select(text).mapInArrow(slots, "range int, gaps binary").repartition("range").sortWithinPartitions(
        "range").mapInArrow(count, "range int, bits binary")
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in counted.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        table[row["range"] * len(bits):(row["range"] + 1) * len(bits)] = bits
    return table


def surroundings(docs: DataFrame, shared, doc_id: str, text: str) -> DataFrame:
    """``(anchor, doc, at, before, after, bytes)`` around every shared anchor.

    ``before`` and ``after`` tell how many of the bytes on either side of the
    anchor's start belong to strings with this anchor; the others are zero.
    """
    def cut(batches):
        for batch in batches:
            for part in sliced(batch, text, 2 << 20):
                data, offsets = text_buffer(part.column(1))
                at, hashes, doc, sides, least = anchors(data, offsets)
                slot = (sides >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                some = (((shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1) * (sides != 0)).any(1)
                at, hashes, doc = at[some], hashes[some], doc[some]
                nearest, furthest = own_strings(at, hashes, least)
                before = np.minimum(at - offsets[doc], furthest)
                after = np.minimum(offsets[doc + 1] - at, WIDTH - nearest)
                padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(WIDTH, np.uint8)])
                column = np.arange(CONTEXT)
                for k in range(0, len(at), 50_000):
                    own = slice(k, k + 50_000)
                    rows = padded[at[own, None] + column]
                    rows[(column < REACH - before[own, None]) | (column >= REACH + after[own, None])] = 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[own].view(np.int64)), part.column(0).take(pa.array(doc[own])),
                         pa.array(at[own] - offsets[doc[own]]), pa.array(before[own]), pa.array(after[own]),
                         pa.FixedSizeBinaryArray.from_buffers(pa.binary(CONTEXT), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())],
                        ["anchor", "doc", "at", "before", "after", "bytes"])

    return docs.select(doc_id, text).mapInArrow(
        cut, "anchor long, doc long, at long, before long, after long, bytes binary")


def repeated_starts(rows: np.ndarray, doc: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings around aligned anchors an earlier document has too.

    Bit ``r`` of a row's first result stands for the string that starts ``r``
    bytes before the anchor. The second result marks the rows that are the first
    to hold some string.
    """
    order, never = np.arange(len(rows)), np.iinfo(np.int64).max
    repeated, first = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
    columns = np.ascontiguousarray(rows.T)
    before, after = before.astype(np.int8), after.astype(np.int8)
    # Columns that no string starts in are sorted two at a time.
    for column in range(CONTEXT - 2, REACH - 1, -2):
        pair = columns[column].astype(np.uint16) << 8 | columns[column + 1]
        order = order[np.argsort(pair[order], kind="stable")]
    # A hash of the string that starts in each column, which rules out most
    # neighbours before bytes are compared.
    factor = 0x9E3779B97F4A7C15
    top = np.uint64(pow(factor, WIDTH - 1, 1 << 64))
    factor, hashed = np.uint64(factor), np.zeros(len(rows), np.uint64)
    for column in range(CONTEXT - 1, REACH, -1):
        hashed = hashed * factor + columns[column]
    for column in range(REACH, -1, -1):
        back = REACH - column
        if back:
            order = order[np.argsort(columns[column][order], kind="stable")]
            hashed -= columns[column + WIDTH] * top
        hashed = hashed * factor + columns[column]
        sorted_hashes = hashed[order]
        same = np.append(False, sorted_hashes[1:] == sorted_hashes[:-1])
        at = np.flatnonzero(same)
        window = slice(column, column + WIDTH)
        same[at] = (rows[order[at], window] == rows[order[at - 1], window]).all(1)
        begins = np.flatnonzero(~same)
        whole = (before[order] >= back) & (after[order] >= WIDTH - back)
        owner = np.where(whole, doc[order], never)
        least = np.repeat(np.minimum.reduceat(owner, begins), np.diff(np.append(begins, len(order))))
        repeated[order[whole & (owner > least)]] |= 1 << back
        first[order[whole & (owner == least)]] = True
    return repeated, first


def repeated_strings(around: DataFrame) -> DataFrame:
    """``(doc, at, starts)`` of anchors with strings that an earlier document has."""

    def search(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if table.num_rows < SORTED_ROWS:
                held = table
                continue
            done, held = compare(table)
            yield from done
        if held is not None:
            yield from compare(held)[0]

    def compare(table):
        """Marks of these rows, and those rows of the last anchor that later ones are held against."""
        if not table.num_rows:
            return [], table
        anchor, doc, at, before, after = (table.column(k).to_numpy() for k in range(5))
        rows = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint8).reshape(-1, CONTEXT)
        starts, first = repeated_starts(rows, doc, before, after)
        some = np.flatnonzero(starts)
        out = pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.array(at[some]), pa.array(starts[some])], ["doc", "at", "starts"])
        return [out], table.filter(pa.array(first & (anchor == anchor[-1]))).combine_chunks()

    # In order of the documents, so that the first holder of a string comes first.
    return around.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(
        search, "doc long, at long, starts long")


def without_repeats(docs: DataFrame, keep_text: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` of each document.

    Removed is every byte in a string of ``WIDTH`` bytes that also starts in a
    document with a smaller id, as the texts came in. ``kept`` holds the bytes
    that remain, or null if ``keep_text`` is false. Ids are whole numbers; rows
    without one are left out, and rows with the same id do not repeat each
    other. A null text is empty.
    """
    docs = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchor_table(docs, "text"))
    marks = repeated_strings(surroundings(docs, shared, "doc_id", "text"))
    marks = stored(marks.groupBy("doc").agg(F.collect_set(F.struct("at", "starts")).alias("marks")))
    joined = docs.join(marks, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "marks.at", "marks.starts")

    def remove(batches):
        for batch in batches:
            found = []
            for name, body, at, starts in zip(*(c.to_pylist() for c in batch.columns)):
                raw = (body or "").encode("utf-8")
                if not at:
                    found.append((name, len(raw), 0, 0, hashlib.sha256(raw).hexdigest(), raw if keep_text else None))
                    continue
                data, back = np.frombuffer(raw, np.uint8), np.arange(REACH + 1)
                begin = (np.array(at)[:, None] - back)[(np.array(starts)[:, None] >> back) & 1 == 1]
                change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + WIDTH, minlength=len(data) + 1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                found.append((name, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            columns = list(zip(*found)) if found else [()] * 6
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    return without_repeats(read_table(spark, data_dir, "documents"), keep_text=False).drop("kept")
