"""Token ids of whole texts, at the speed of a dictionary lookup per word.

Sub-word tokenizers split a text at white space before they merge symbols, so
a text can be cut before a space or line feed that follows a printing
character without changing its ids. Each distinct chunk is encoded once by the
tokenizers library; a text's ids are its chunks' ids, one after the other.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pricelens.llm.bpe import WordMerger
from pricelens.llm.bytesets import pieces, spans, starts_of, text_buffer

# Distinct irregular chunks that one Python worker remembers between batches.
REMEMBERED_CHUNKS = 200_000

# Longest chunk, in bytes, that the batched merges take.
LONGEST_WORD = 40


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file's text (a vocabulary, a few MB) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to an ASCII or Latin-1 letter."""
    folded = data | 0x20
    letter = (folded >= 0x61) & (folded <= 0x7A)
    lead = np.flatnonzero(data == 0xC3)
    lead = lead[lead + 1 < len(data)]
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    return letter


def chunk_offsets(data: np.ndarray, offsets: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Where the texts of a buffer can be cut without changing their tokens.

    A cut goes before a space or line feed whose preceding character is
    certainly not white space (an ASCII printing character, or a longer
    character outside the blocks that hold Unicode spaces), and between a
    letter and a following full stop, comma or similar mark.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    at = np.flatnonzero(cut)
    before = data[at - 1]
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    cut[at[(before >= 0x7F) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)))]] = False
    mark = np.zeros(256, bool)
    mark[list(b".,:;!?")] = True
    cut[1:-1] |= mark[data[1:]] & letter[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes batches of texts with one tokenizer (a JSON file's content).

    Distinct chunks that are plain words (an optional space, then letters) go
    through the batched merges; all others through the tokenizers library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)
        self.merger = WordMerger(model["model"])
        # A vocabulary with word ends is lower-case and has no spaces.
        self.folds = bool(model["model"].get("end_of_word_suffix"))
        self.known: dict[bytes, list[int]] = {}

    def _irregular(self, chunks: list[bytes]) -> list[list[int]]:
        """Ids of chunks by the library, each distinct one once while remembered."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {}
        new = [c for c in chunks if c not in self.known]
        for first in range(0, len(new), 20_000):
            part = new[first:first + 20_000]
            encoded = self.tokenizer.encode_batch_fast([c.decode("utf-8") for c in part], add_special_tokens=False)
            self.known.update(zip(part, (e.ids for e in encoded)))
        return [self.known[c] for c in chunks]

    def _learn(self, distinct: pa.Array) -> None:
        """Fill ``ids``, ``starts`` and ``lengths`` with the distinct chunks' ids."""
        data, offsets = text_buffer(distinct)
        size = np.diff(offsets)
        first = offsets[:-1]
        blank = (size > 0) & (data[np.minimum(first, max(len(data) - 1, 0))] == 0x20) if len(data) else size > 0
        letters = starts_of(_letters(data))
        plain = (letters[offsets[1:]] - letters[first] + blank == size) & (size > blank) & (size <= LONGEST_WORD)
        if self.folds:
            data = data.copy()
            upper = (data >= 0x41) & (data <= 0x5A)
            accented = np.flatnonzero(data[:-1] == 0xC3) + 1
            accented = accented[(data[accented] <= 0x9E) & (data[accented] != 0x97)]
            upper[accented] = True
            data[upper] += 0x20
            first, size = first + blank, size - blank
        ids, inner = self.merger.merge(data, first[plain], size[plain])
        others = self._irregular(distinct.filter(pa.array(~plain)).to_pylist())
        self.lengths = np.zeros(len(distinct), np.int64)
        self.starts = np.zeros(len(distinct), np.int64)
        self.lengths[plain], self.starts[plain] = np.diff(inner), inner[:-1]
        lengths = np.fromiter(map(len, others), np.int64, len(others))
        self.lengths[~plain], self.starts[~plain] = lengths, len(ids) + starts_of(lengths)[:-1]
        self.ids = np.concatenate([ids, np.fromiter((i for x in others for i in x), np.uint32, int(lengths.sum()))])

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per chunk its entry in the tables of known chunks and its end byte in
        the batch; per text the number of chunks before it (``n + 1`` values)."""
        data, offsets = text_buffer(texts)
        cuts = chunk_offsets(data, offsets, _letters(data)) if len(data) else np.zeros(1, np.int64)
        coded = pieces(data, cuts).dictionary_encode()
        self._learn(coded.dictionary)
        return coded.indices.to_numpy(), cuts[1:], np.searchsorted(cuts, offsets)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        entry, _, first = self.chunks(texts)
        return np.diff(starts_of(self.lengths[entry])[first])

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the ``n + 1`` offsets of the texts.

        With ``end_id``, each text's ids are followed by that id.
        """
        entry, _, first = self.chunks(texts)
        lengths = self.lengths[entry]
        ids = self.ids[np.repeat(self.starts[entry], lengths) + spans(lengths)]
        offsets = starts_of(lengths)[first]
        if end_id is None:
            return ids, offsets
        shift = np.arange(len(offsets))
        out = np.full(len(ids) + len(texts), end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[offsets[1:] + shift[:-1]] = False
        out[keep] = ids
        return out, offsets + shift


_ENCODERS: dict[int, ChunkEncoder] = {}


def encoder_for(definition: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = ChunkEncoder(definition)
    return _ENCODERS[key]
