"""Token ids of a corpus in compressed, checksummed binary files.

A file is a run of sections. A section has a header (counts of documents, ids
and blocks), the ids and lengths of its documents, and its blocks as written by
``id_coder``. Sections are written as the texts arrive and read one at a time.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.bytesets import sliced, starts_of
from pricelens.llm.files import new_file, open_file
from pricelens.llm.id_coder import decode_ids, encode_ids
from pricelens.llm.storage import stored
from pricelens.llm.tokens import encoder_for, share_tokenizer, tokenizer_path
from pricelens.session import new_work_dir
from pricelens.sources.tables import read_table

HEADER = struct.Struct("<4sIQIII")
MAGIC = b"IDS1"

# Ids that make up a section: enough blocks to code side by side.
SECTION_IDS = 4_000_000


def write_section(out, names: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    digits, used, sums = encode_ids(ids)
    docs = zlib.compress(names.astype("<i8").tobytes() + lengths.astype("<i8").tobytes(), 1)
    out.write(HEADER.pack(MAGIC, len(names), len(ids), len(used), len(docs), zlib.crc32(docs)))
    for part in (docs, used.astype("<u4").tobytes(), sums.astype("<u4").tobytes(), digits.tobytes()):
        out.write(part)


def read_sections(stream):
    """``(document ids, lengths, token ids)`` of each section; damage raises ``ValueError``."""
    while head := stream.read(HEADER.size):
        magic, n_docs, n_ids, n_blocks, size, check = HEADER.unpack(head)
        docs = stream.read(size)
        if magic != MAGIC or zlib.crc32(docs) != check:
            raise ValueError("not a file of token ids, or a damaged one")
        table = np.frombuffer(zlib.decompress(docs), "<i8")
        used, sums = np.frombuffer(stream.read(4 * n_blocks), "<u4"), np.frombuffer(stream.read(4 * n_blocks), "<u4")
        digits = np.frombuffer(stream.read(2 * int(used.sum(dtype=np.int64))), "<u2")
        yield table[:n_docs], table[n_docs:], decode_ids(digits, used.astype(np.int64), sums, n_ids)


def write_id_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Encode whole texts and write their ids in ascending order of ``doc_id``.

    Returns ``(path, number, ids, start)`` per file: its place in the order, its
    ids, and the ids in all files before it. Each document ends with
    ``end_id``; a null text is that id alone. Document ids are whole numbers;
    rows without one are left out.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches):
        encoder, names, lengths, held, waiting, total = encoder_for(shared.value), [], [], [], 0, 0
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        with new_file(folder, ".ids") as (out, path):
            while batch is not None:
                following = next(batches, None)
                for part in sliced(batch, "text"):
                    ids, offsets = encoder.encode(part.column(1), end_id)
                    names.append(part.column(0).to_numpy())
                    lengths.append(np.diff(offsets))
                    held.append(ids)
                    waiting += len(ids)
                    total += len(ids)
                    if waiting >= SECTION_IDS:
                        write_section(out, *map(np.concatenate, (names, lengths, held)))
                        names, lengths, held, waiting = [], [], [], 0
                batch = following
            if names:
                write_section(out, *map(np.concatenate, (names, lengths, held)))
        yield pa.RecordBatch.from_pydict({"path": [path], "number": [TaskContext.get().partitionId()], "ids": [total]})

    ordered = (docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = stored(ordered.mapInArrow(write, "path string, number long, ids long"))
    # One row per file, so this window is small.
    before = F.sum("ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_id_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of each document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are 32-bit
    little-endian, or null if ``with_ids`` is false.
    """
    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as stream:
                    for names, lengths, ids in read_sections(stream):
                        raw, offsets = ids.astype("<u4").view(np.uint8), starts_of(lengths)
                        own = [raw[4 * a:4 * b] for a, b in zip(offsets, offsets[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names), pa.array(start + offsets[:-1]), pa.array(lengths),
                             pa.array([zlib.crc32(x) for x in own], pa.int64()),
                             pa.array([x.tobytes() for x in own] if with_ids else [None] * len(own), pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
                        start += len(ids)

    files = stored(files)
    return files.select("path", "start").repartition(max(files.count(), 1), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def document_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and list the documents read back."""
    files = write_id_files(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), 2,
                           new_work_dir(spark, "token-ids"))
    return read_id_files(files, with_ids=False).drop("ids")
