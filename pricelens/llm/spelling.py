"""Groups spelling variants: words of a corpus that differ by one letter.

Of two such words, one half is the same in both. So each word is searched for
twice: with its second half matched exactly and one error in the first, from the
end to the start, and the other way round. Both searches run in an index of
suffixes over the delimited vocabulary, once over the words and once over the
words written backwards.

The vocabulary grows with the corpus. It is therefore cut into ranges of words
that begin (or end) alike, with an index for each range. A word is looked up in
the ranges that can hold its exact half.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.bytesets import pieces, sliced, text_buffer
from pricelens.llm.storage import stored
from pricelens.llm.suffix_index import SuffixIndex, code_points

# Letters by their UTF-8 bytes: A-Z, a-z, and 0xC3, which starts all of À-ÿ and
# is followed by one more byte. A-Z become a-z.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

LEAST_LETTERS = 5
LEAST_COUNT = 3

# Bytes of text whose words are counted together.
COUNTED_BYTES = 8 << 20

# Words in one index, and words that are searched for together.
RANGE_WORDS = 50_000
SEARCHED = 10_000

_SHAPE = "range int, query boolean, spelled string, exact int, n long"


def text_words(texts: pa.Array) -> pa.Array:
    """The words of a column of texts, one after the other, in UTF-8."""
    data, offsets = text_buffer(texts)
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    letters = _LOWER[data[inside]]
    return pieces(letters, np.append(np.cumsum(inside)[begins] - 1, len(letters)))


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: words of at least ``least_letters`` letters that occur ``least_count`` times.

    A word is a longest run of Latin letters, with A-Z in lower case.
    """
    def count(batches):
        for part in (part for batch in batches for part in sliced(batch, text, COUNTED_BYTES)):
            words = text_words(part.column(0)).value_counts()
            names, counts = words.field(0).cast(pa.string()), words.field(1)
            long = pc.greater_equal(pc.utf8_length(names), least_letters)
            yield pa.RecordBatch.from_arrays([names.filter(long), counts.filter(long)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other, n)`` for all words ``(word, n)`` that differ by one inserted, deleted or replaced letter.

    ``n`` is that of the other word. A pair may come up twice in each direction.
    Words are distinct and not empty.
    """
    # "<" marks words to be read from the start, ">" those to be read from the end.
    keys = words.select(F.explode(F.array(F.concat(F.lit("<"), "word"), F.concat(F.lit(">"), F.reverse("word")))).alias("key"), "n")
    ranges = -(-2 * words.count() // RANGE_WORDS) or 1
    cut = stored(keys.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()))
    starts = sorted((r["start"], r["range"]) for r in cut.groupBy("range").agg(F.min("key").alias("start")).collect())
    shared = words.sparkSession.sparkContext.broadcast(([s for s, _ in starts], [r for _, r in starts]))

    def deal(batches):
        """Each word to the index of its range, and to the ranges in which it is searched for."""
        begins, numbers = shared.value
        for batch in batches:
            rows = []
            for key, n, own in zip(*(c.to_pylist() for c in batch.columns)):
                length = len(key) - 1
                exact = 1 + (length // 2 if key[0] == "<" else length - length // 2)
                rows.append((own, False, key[::-1], exact, n))
                half = key[:exact]
                first, last = bisect_right(begins, half) - 1, bisect_right(begins, half + chr(0x10FFFF)) - 1
                rows.extend((numbers[k], True, key[::-1], exact, n) for k in range(max(first, 0), last + 1))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int32(), pa.bool_(), pa.string(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["range", "query", "spelled", "exact", "n"])

    dealt = cut.select("key", "n", "range").mapInArrow(deal, _SHAPE)
    return dealt.repartitionById(starts[-1][1] + 1 if starts else 1, "range").sortWithinPartitions("range", "query").mapInArrow(
        _search_ranges, "word string, other string, n long")


def _plain(spelled: str) -> str:
    """The word of a key that was written backwards, with its mark at the end."""
    return spelled[-2::-1] if spelled[-1] == "<" else spelled[:-1]


def _search_ranges(batches):
    """Build the index of each range from its first rows, then search it for the others."""
    now, words, counts, index = None, [], [], None
    for batch in batches:
        number, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(number) != 0) | (np.diff(query.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            if a == b:
                continue
            if number[a] != now:
                now, words, counts, index = number[a], [], [], None
            spelled = batch.column(2).slice(a, b - a).to_pylist()
            if not query[a]:
                words += spelled
                counts += batch.column(4).slice(a, b - a).to_pylist()
                continue
            if index is None:
                index = SuffixIndex(*code_points(words))
            exact = batch.column(3).slice(a, b - a).to_numpy()
            for k in range(0, len(spelled), SEARCHED):
                part = spelled[k:k + SEARCHED]
                asked, found = index.one_error(*code_points(part), exact[k:k + SEARCHED])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_plain(part[i]) for i in asked.tolist()], pa.string()),
                     pa.array([_plain(words[i]) for i in found.tolist()], pa.string()),
                     pa.array([counts[i] for i in found.tolist()], pa.int64())], ["word", "other", "n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)`` rows without cycles: the last form of each chain.

    Every round doubles the distance that is followed.
    """
    up = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        after = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(up.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        up = moved.drop("next")
        if moved.filter("next IS NOT NULL").isEmpty():
            return up


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word (see ``word_counts``).

    ``n_near`` counts the words that differ by one letter. ``form`` is the most
    frequent of them (ties: the first in code-point order) if it occurs at least
    twice as often as the word, else null. ``root`` is where following the forms
    ends, the word itself if it has none. Null texts hold no words.
    """
    words = stored(word_counts(docs, text, least_letters, least_count))
    near = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("n")).alias("less"), "other")).alias("near"))
    near = near.select("word", F.size("near").alias("n_near"), F.array_min("near").alias("best"))
    known = words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")))
    known = stored(known.select("word", F.col("best.other").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                (-F.col("best.less")).alias("form_n")))
    ends = last_forms(known.filter("form IS NOT NULL"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
