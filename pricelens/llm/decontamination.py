"""Search of documents for passages of benchmark items.

Wu-Manber search for many patterns at once, over words instead of bytes: a
table gives, for the pair of words at the end of the search window, how far the
window can move without missing a pattern. Where it cannot move, the bucket of
patterns that end in this pair is consulted, and the words are compared.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from pricelens.llm.bytesets import pieces, sliced, starts_of, text_buffer
from pricelens.llm.storage import nested, stored
from pricelens.sources.tables import read_table

# Consecutive words that make a passage, and the share of a document's words in
# such passages (one in so many) from which on it is contaminated.
PASSAGE_WORDS = 13
CONTAMINATED_ONE_IN = 20

# Bytes of benchmark text that are searched for in one go.
BLOCK_BYTES = 32 << 20

# What each byte becomes in a word: digits, letters in lower case and all bytes
# of non-ASCII characters stay; 0 ends a word.
WORD_BYTES = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_low:_high + 1] = np.arange(_low, _high + 1)
WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and the ``n + 1`` offsets of the texts."""
    data, offsets = text_buffer(texts)
    folded = WORD_BYTES[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    kept = starts_of(inside)
    starts = np.flatnonzero(begins)
    bounds = np.append(kept[starts], kept[-1])
    return pieces(folded[inside], bounds), np.searchsorted(starts, offsets)


class WordPatterns:
    """Patterns of one length, ready for the search.

    ``patterns`` is a matrix of word numbers, one distinct pattern a row.
    """

    BITS = 20

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.longest_shift = self.length - self.block + 1
        self.shift = np.full(1 << self.BITS, self.longest_shift, np.int32)
        for end in range(self.block - 1, self.length):
            slot = self._slot(patterns[:, end - self.block + 1:end + 1])
            np.minimum.at(self.shift, slot, self.length - 1 - end)
        # Within a bucket (same last block), patterns lie in the order of a hash of all their words.
        keys = self._key(patterns)
        order = np.argsort(keys, kind="stable")
        self.keys, self.patterns, self.order = keys[order], patterns[order], order

    def _slot(self, block: np.ndarray) -> np.ndarray:
        a = block[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (a ^ (a >> np.uint64(29))) + block[:, -1].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def _key(self, words: np.ndarray) -> np.ndarray:
        mixed = np.zeros(len(words), np.uint64)
        for column in words.T:
            mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x100000001B3)
            mixed ^= mixed >> np.uint64(31)
        bucket = self._slot(words[:, -self.block:]).astype(np.uint64)
        return (bucket << np.uint64(64 - self.BITS)) | (mixed >> np.uint64(self.BITS))

    def find(self, words: np.ndarray, lanes: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Start of every occurrence in ``words`` and the pattern found there.

        The array is searched at many places side by side, each place moving
        on by its own shifts.
        """
        if len(words) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edges = np.linspace(self.length - 1, len(words), min(lanes, len(words)) + 1).astype(np.int64)
        at, stop = edges[:-1], edges[1:]
        hits = []
        while True:
            on = at < stop
            at, stop = at[on], stop[on]
            if not len(at):
                break
            shift = self.shift[self._slot(np.column_stack([words[at - self.block + 1], words[at]]))]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        ends = np.concatenate(hits)
        window = words[ends[:, None] - np.arange(self.length - 1, -1, -1)]
        known = (window >= 0).all(1)
        ends, window = ends[known], window[known]
        keys = self._key(window)
        first = np.searchsorted(self.keys, keys, "left")
        last = np.searchsorted(self.keys, keys, "right")
        starts, found = [], []
        while True:  # patterns with an equal hash, one after the other
            open_ = first < last
            ends, window, first, last = ends[open_], window[open_], first[open_], last[open_]
            if not len(ends):
                break
            same = (self.patterns[first] == window).all(1)
            starts.append(ends[same] - self.length + 1)
            found.append(self.order[first[same]])
            first = first + 1
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(found)


class PassageIndex:
    """The passages of a block of benchmark items.

    A passage is ``width`` consecutive words of an item; an item of fewer words
    (but not none) is one passage.
    """

    def __init__(self, item_ids: list[str], texts: pa.Array, width: int):
        words, offsets = words_of(texts)
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        numbers = coded.indices.to_numpy().astype(np.int64)
        counts = np.diff(offsets)
        self.item_ids, self.searches = item_ids, []
        for length in np.unique(np.minimum(counts, width)):
            if length == 0:
                continue
            items = np.flatnonzero(np.minimum(counts, width) == length)
            per_item = counts[items] - length + 1
            owner = np.repeat(items, per_item)
            start = np.concatenate([np.arange(offsets[i], offsets[i] + n) for i, n in zip(items, per_item)])
            rows, which = np.unique(numbers[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            self.searches.append((WordPatterns(rows), owner[order], starts_of(np.bincount(which.ravel(), minlength=len(rows)))))

    def search(self, words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word whether it is in an occurrence, and the distinct
        ``(document, item)`` pairs with one."""
        numbers = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy().astype(np.int64)
        change = np.zeros(len(numbers) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for patterns, owner, first in self.searches:
            start, found = patterns.find(numbers)
            doc = np.searchsorted(offsets, start, "right") - 1
            inside = start + patterns.length <= offsets[doc + 1]
            start, found, doc = start[inside], found[inside], doc[inside]
            np.add.at(change, start, 1)
            np.add.at(change, start + patterns.length, -1)
            seen = np.unique(np.column_stack([doc, found]), axis=0) if len(doc) else pairs[0]
            many = first[seen[:, 1] + 1] - first[seen[:, 1]]
            at = np.repeat(first[seen[:, 1]] - starts_of(many)[:-1], many) + np.arange(many.sum())
            pairs.append(np.column_stack([np.repeat(seen[:, 0], many), owner[at]]))
        return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


_INDEX: dict[tuple, PassageIndex] = {}


def _index(block: tuple, width: int) -> PassageIndex:
    """This worker's index of a block of items, kept between tasks."""
    name, ids, texts = block
    if (name, width) not in _INDEX:
        _INDEX.clear()
        _INDEX[name, width] = PassageIndex(ids, pa.array(texts, pa.string()), width)
    return _INDEX[name, width]


def _item_blocks(items: DataFrame, block_bytes: int):
    """The ``(id, text)`` items in blocks of about ``block_bytes`` of text, at least one."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= block_bytes:
            yield uuid.uuid4().hex, ids, texts
            ids, texts, size = [], [], 0
    yield uuid.uuid4().hex, ids, texts


def benchmark_passages(docs: DataFrame, items: DataFrame, keep: list[str], width: int = PASSAGE_WORDS,
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns ``keep`` of each document with ``_words``, ``_hit`` and ``_items``.

    ``_hit`` counts the words inside any occurrence of a passage of the items,
    and ``_items`` lists, sorted as strings, the items with such a passage.
    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.

    Items are handed to the executors in blocks of about ``block_bytes`` of
    text. A benchmark of more than one block is searched for in as many passes
    over the documents, which are written in between, so that a task never
    holds more than one block. A null text has no words. An item with a null id
    or text is left out. Repeated rows are searched each by itself.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()

    def shape(*own: tuple) -> StructType:
        return StructType([*[StructField(name, kind) for name, kind in own], *[docs.schema[c] for c in keep]])

    listed = ("_items", ArrayType(StringType()))
    carried = docs.select(F.col(text).alias("_text"), F.lit(None).cast("binary").alias("_bits"),
                          F.lit(None).cast("array<string>").alias("_items"), *keep)
    blocks = _item_blocks(rows, block_bytes)
    block = next(blocks)
    while block:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast(block)
        search = _search_block(shared, width, last=following is None)
        if following is None:
            return carried.mapInArrow(search, shape(("_words", LongType()), ("_hit", LongType()), listed))
        carried = stored(carried.mapInArrow(search, shape(("_text", StringType()), ("_bits", BinaryType()), listed)))
        shared.unpersist()
        block = following


def _search_block(shared, width: int, last: bool):
    """The pass over the documents for one block of items."""

    def search(batches):
        index = _index(shared.value, width)
        for batch in batches:
            for part in sliced(batch, "_text", 2 << 20):
                words, offsets = words_of(part.column(0))
                hit, pairs = index.search(words, offsets)
                bits, found = part.column(1).to_pylist(), [set(x or ()) for x in part.column(2).to_pylist()]
                for k, earlier in enumerate(bits):
                    if earlier:
                        own = slice(offsets[k], offsets[k + 1])
                        hit[own] |= np.unpackbits(np.frombuffer(earlier, np.uint8))[:own.stop - own.start].astype(bool)
                for doc, item in pairs:
                    found[doc].add(index.item_ids[item])
                listed = pa.array([sorted(x) for x in found], pa.list_(pa.string()))
                if last:
                    head = [pa.array(np.diff(offsets)), pa.array(np.diff(starts_of(hit)[offsets])), listed]
                    names = ["_words", "_hit", "_items"]
                else:
                    packed = [np.packbits(hit[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
                    head, names = [part.column(0), pa.array(packed, pa.binary()), listed], ["_text", "_bits", "_items"]
                yield pa.RecordBatch.from_arrays(head + part.columns[3:], names + part.schema.names[3:])

    return search


def is_contaminated(one_in: int = CONTAMINATED_ONE_IN):
    """Whether at least one word in ``one_in`` lies in a benchmark passage."""
    return (F.col("_hit") > 0) & (F.col("_hit") * one_in >= F.col("_words"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return benchmark_passages(nested(docs), items, ["row"], text="row.text").filter(~is_contaminated()).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.col("_words").alias("n_words"), F.col("_hit").alias("n_hit"),
                        F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
