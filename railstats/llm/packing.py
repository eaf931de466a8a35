"""Packing of tokenised documents by their binary length.

A document of n tokens is cut into pieces whose lengths are the powers of two
that sum to n, with as many full sequences as fit first. A piece is a sequence
of its own: no sequence crosses documents and none needs padding. Pieces of
equal length share a bucket, so a loader draws its batches from one bucket. No
data moves between tasks.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_MOST_WORDS = 1_200_000
# str.split() cuts at these control characters, which tokenizers do not see as white space.
_CONTROL_SPACES = re.compile("[\x1c-\x1f]")
# A single full stop or comma that ends a word is a unit of its own.
_WORD_END = re.compile(r"([.,])(?<=[^\W_][.,])(?!\S)")

# Byte-level vocabularies write each byte as a visible character: those without one of their own follow after 255.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNSEEN)}

_encoders: dict[bytes, WordEncoder] = {}


class WordEncoder:
    """Encodes texts by looking up the ids of words met before.

    That needs a tokenizer that ignores case, drops white space and never joins
    letters and punctuation, as a small trial shows at the start; with any other,
    whole texts are encoded. Remembers a bounded number of words.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._words: dict[str, bytes] = {}
        whole, *parts = self._ids(["Then, to it.", "then", ",", "to", "it", "."])
        self._by_word = whole == b"".join(parts)
        trial = ["then", "zyxwvut", "abcdefghijklmnopqrstuvwxyz", "q", "för", "größe", "àéîõü", "слово", "語"]
        self._plain_words = self._by_word and self._ids(trial) == list(map(self._plain_ids, trial))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(e.ids)}I", *e.ids) for e in encoded]

    def _plain_ids(self, word: str) -> bytes:
        """Ids of a word that no normaliser changes and nothing cuts, straight from the vocabulary's merges."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        tokens = self._tokenizer.model.tokenize(letters)
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha() and is_normalized("NFC", w)] if self._plain_words else []
        self._words.update(zip(plain, map(self._plain_ids, plain), strict=True))
        others = [w for w in words if w not in self._words]
        if others:
            self._words.update(zip(others, self._ids(others), strict=True))

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        # The lower case of a capital sigma depends on its neighbours in Python only.
        if not self._by_word or "\u03a3" in text or _CONTROL_SPACES.search(text):
            return self._ids([text])[0]
        words = _WORD_END.sub(r" \1", text.lower()).split()
        new = list(set(words).difference(self._words))
        if new:
            if len(self._words) + len(new) > _MOST_WORDS:
                self._words.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(self._words.__getitem__, words))


def _encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker; later tasks find its words."""
    key = blake2b(definition.encode()).digest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` tokens, longest first."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start = len(pieces) * longest
    while start < n:
        length = 1 << ((n - start).bit_length() - 1)
        pieces.append((start, length))
        start += length
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", longest: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenise and cut ``docs``; one row per piece.

    Columns: the id, ``start`` (token in its document), ``length`` (a power of
    two, at most ``longest``), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` (0: a piece is a whole sequence)
    and ``bucket`` (binary logarithm of the length).

    Every document ends with ``end_id``, so a NULL or empty text is one piece of
    one token. Rows with equal or NULL ids are packed one by one. The tokenizer
    file is read where the job is started and sent to the tasks.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        encode = _encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, starts, lengths, ids, totals = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = encode(text.as_py() or "") + end
                    for start, length in binary_pieces(len(tokens) // 4, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(tokens[4 * start : 4 * (start + length)])
                        totals.append(len(tokens) // 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(starts), pa.array(lengths), pa.array(ids, pa.binary()), pa.array(totals)],
                    ["id", "start", "length", "ids", "doc_tokens"],
                )

    pieces = docs.select(id_col, text_col).mapInArrow(cut, f"id {id_type}, start long, length long, ids binary, doc_tokens long")
    return pieces.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )
