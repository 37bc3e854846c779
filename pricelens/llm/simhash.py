"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked when they differ in few bits. To find such pairs, a
fingerprint is mapped to the bit counts of its 32 two-bit segments. The
Manhattan distance of two count vectors is never above the number of differing
bits, so near fingerprints are near points, and a grid over the points holds
each linked pair in a common cell. Pairs of a cell are first held against the
Manhattan bound and then compared bit by bit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from pricelens.llm.bytesets import sliced, starts_of, text_buffer
from pricelens.llm.graph import components
from pricelens.llm.storage import nested, stored
from pricelens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2

# Cells with more fingerprints than this are searched through shared neighbours.
CROWDED = 32

# Every other bit of a fingerprint: the low bit of each segment.
LOW_BITS = 0x5555555555555555

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def text_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """The 64-bit fingerprint of each text of a column.

    A bit is set if it is set in over half of the hashes of the text's runs of
    ``width`` words (a shorter text is one run; one without words gives 0).
    """
    data, offsets = text_buffer(texts)
    inside = ~_BLANK[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    # Words stay, each followed by one space at most.
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    kept = inside.copy()
    kept[end[end < len(data)]] = True
    place = starts_of(kept)
    joined = np.where(inside, _LOWER[data], 0x20)[kept].astype(np.uint8).tobytes()
    start, end = place[start], place[end]
    first = np.searchsorted(place[np.flatnonzero(begins)], place[offsets]) if len(start) else np.zeros(len(offsets), int)
    out = np.zeros(len(texts), np.uint64)
    for k in range(len(texts)):
        a, b = int(first[k]), int(first[k + 1])
        if a == b:
            continue
        run = min(width, b - a)
        pieces = map(joined.__getitem__, map(slice, start[a:b - run + 1].tolist(), end[a + run - 1:b].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(42)), np.uint64, b - a - run + 1)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        out[k] = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0]
    return out


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a signed number."""

    def compute(batches):
        for batch in batches:
            for part in sliced(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(text_fingerprints(part.column(1), width).view(np.int64))],
                    [doc_id, "fingerprint"])

    shape = StructType([docs.schema[doc_id], StructField("fingerprint", LongType())])
    return docs.select(doc_id, text).mapInArrow(compute, shape)


def segment_counts(fingerprint: Column) -> Column:
    """Bit counts of the two-bit segments, each written as 00, 01 or 11.

    In this form, the number of differing bits of two vectors is their
    Manhattan distance.
    """
    shifted = F.shiftrightunsigned(fingerprint, 1)
    low = F.lit(LOW_BITS)
    return (fingerprint.bitwiseOR(shifted)).bitwiseAND(low).bitwiseOR(
        F.shiftleft(fingerprint.bitwiseAND(shifted).bitwiseAND(low), 1))


def grid_masks(max_bits: int) -> list[int]:
    """Which segments make up a grid cell, once for each grid.

    The segments are dealt to ``max_bits + 3`` groups. Points within the bound
    differ in at most ``max_bits`` groups, so they agree in some three.
    """
    groups = max_bits + 3
    masks = [sum(3 << (2 * s) for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    union = [reduce(int.__or__, some) for some in combinations(masks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in union]


def near_pairs(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the ids of ``(id, fingerprint)`` rows.

    Fingerprints must be distinct. Pairs in ordinary cells are all linked. In a
    crowded cell, where all pairs would be too many, fingerprints are linked
    through the bit patterns next to both: two that differ in at most two bits
    have a pattern in common that is one bit or less away from each. All that
    share a pattern are linked to the smallest id among them, which leaves the
    same documents connected.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    counts = segment_counts(F.col("fingerprint"))
    cells = points.withColumn("counts", counts).select(
        "id", "fingerprint", "counts",
        F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in grid_masks(max_bits)])).alias("grid", "cell"))
    sizes = stored(cells.groupBy("grid", "cell").count().filter("count > 1"))
    shared = stored(cells.join(sizes, ["grid", "cell"]))
    few = shared.filter(F.col("count") <= CROWDED)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.id") < F.col("b.id"))
                   & (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_bits)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    links = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    crowd = shared.filter(F.col("count") > CROWDED).select("id", "fingerprint").distinct()
    patterns = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63)))
                                               for k in range(64)])
    if max_bits == 1:
        # One bit apart: one of the two is the other's neighbour.
        near = crowd.select("id", "fingerprint", F.explode(patterns).alias("pattern"))
        other = crowd.select(F.col("id").alias("b"), F.col("fingerprint").alias("pattern"))
        more = near.join(other, "pattern").filter("id < b").select(F.col("id").alias("a"), "b")
    else:
        near = crowd.select("id", F.explode(patterns).alias("pattern"))
        least = near.groupBy("pattern").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids"))
        more = least.filter(F.size("ids") > 1).select("a", F.explode("ids").alias("b")).filter("a < b")
    return links.union(more).distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints that differ in at most ``max_bits`` bits, the row's own
    included. Texts that are null or without words have fingerprint 0 and are
    linked like any others. Equal fingerprints are searched once.
    """
    marked = stored(fingerprints(docs, width, doc_id, text).withColumnRenamed(doc_id, "id"))
    prints = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    # Fingerprints stand for themselves in the graph: ids may repeat.
    classes = components(near_pairs(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    grouped = stored(prints.join(classes, prints["fingerprint"] == classes["node"], "left")
                     .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")))
    least = stored(grouped.groupBy("component").agg(F.min("id").alias("component_id")))
    return marked.join(grouped.drop("id"), "fingerprint").join(least, "component").select(
        F.col("id").alias(doc_id), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates (that with the smallest id,
    and only one of those that share it), with all their columns."""
    rows = stored(nested(docs).withColumn("number", F.monotonically_increasing_id()))
    key = F.struct(F.col("row.doc_id").alias("id"), "number")
    found = near_duplicates(rows.select(key.alias("key"), F.col("row.text").alias("text")), doc_id="key")
    others = found.filter("key <> component_id").select("key.number")
    return rows.join(stored(others), "number", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
