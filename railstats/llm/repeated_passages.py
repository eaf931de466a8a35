"""Removal of lines and passages that documents share, by hashing them.

Each line is hashed as a whole, and of equal lines anywhere in the corpus the
earliest stays. Lines are also cut at the ends of sentences, because shared
passages often start or end inside a line. Repeated units next to each other form
a run, and runs of enough words are cut out too. Texts are normalised before
hashing. Offsets of what was cut refer to the original text.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from struct import Struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.session import cut_lineage

_LINE = re.compile(r"[^\n]+")
_SENTENCE = re.compile(r"[^.!?]+[.!?]*")
_NOT_WORD = re.compile(r"\W+")
# Keeps the hashes of whole lines apart from those of sentences.
_OF_LINE = 0x5BD1E995
_TWO_LONGS = Struct("<qq")
# A unit with more than this share of all repeats counts as frequent.
_FREQUENT = 0.001


def _key(words: str) -> tuple[int, int]:
    """A 128-bit hash as two numbers: with fewer bits, units of a large corpus would collide and lose text of their own."""
    return _TWO_LONGS.unpack(blake2b(words.encode("utf-8", "surrogatepass"), digest_size=16).digest())


def _units(text: str) -> list[tuple[int, ...]]:
    """(start, end, words, number, sentences, and a hash as two numbers) of each sentence that has a word, and of each line that isn't blank.

    Sentences are numbered through the text. A line has the number of its first
    one and how many it has; for a sentence that count is 0. A line without a word
    counts as one sentence, and its characters are hashed.
    """
    found, number = [], 0
    for line in _LINE.finditer(text):
        plain = line[0].lstrip()
        if not plain:
            continue
        start, parts = line.end() - len(plain), []
        for m in _SENTENCE.finditer(line[0]):
            words = _NOT_WORD.sub(" ", m[0].lower()).strip()
            if words:
                key = _key(words)
                at = line.start() + m.start() + len(m[0]) - len(m[0].lstrip())
                found.append((at, line.start() + m.end(), words.count(" ") + 1, number + len(parts), 0, *key))
                parts.append(words)
        if len(parts) != 1:
            key = _key(" ".join(parts) or plain.rstrip())
        found.append((start, line.end(), sum(p.count(" ") + 1 for p in parts), number, max(1, len(parts)), key[0] ^ _OF_LINE, key[1]))
        number += max(1, len(parts))
    return found


def _hashed_units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                units = [(i, *u) for i, t in enumerate(part.column(2)) for u in _units(t.as_py() or "")]
                if units:
                    rows, *numbers, key, check = zip(*units, strict=True)
                    rows = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(rows),
                            part.column(1).take(rows),
                            *(pa.array(c, pa.int32()) for c in numbers),
                            *(pa.array(c, pa.int64()) for c in (key, check)),
                        ],
                        ["id", "text_hash", "start", "end", "words", "number", "sentences", "key", "check"],
                    )

    id_type = docs.schema[id_col].dataType.simpleString()
    known = docs.where(F.col(id_col).isNotNull()).select(id_col, F.xxhash64(text_col), text_col)
    return known.mapInArrow(
        cut, f"id {id_type}, text_hash long, start int, end int, words int, number int, sentences int, key long, check long"
    )


def _later_occurrences(units: DataFrame) -> DataFrame:
    """Units that occur earlier too.

    Frequent units, a bounded number of them, look up their first occurrence in a
    table that every task has. In the join for the others they only pass through,
    spread over all tasks.
    """
    place = F.struct("id", "text_hash", "start")
    first = cut_lineage(units.groupBy("key", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    limit = (first.agg(F.sum("n")).first()[0] or 0) * _FREQUENT
    frequent = first.where(F.col("n") > limit).select("key", "check", F.col("first").alias("of_frequent"))
    others = first.where(F.col("n") <= limit).select(F.col("key").alias("to"), "check", "first")
    looked_up = units.join(F.broadcast(frequent), ["key", "check"], "left")
    spread = F.when(F.col("of_frequent").isNull(), F.col("key")).otherwise(F.xxhash64("id", "start"))
    found = looked_up.withColumn("to", spread).join(others, ["to", "check"], "left")
    return found.where(place != F.coalesce("of_frequent", "first"))


def _cut_out(units: list[dict], least_words: int, least_unit: int) -> list[tuple[int, int]]:
    """(start, end) of what goes: runs of at least ``least_words`` words, and of shorter runs the whole lines."""
    runs: list[list[tuple[int, int, int, bool]]] = []
    after = -1
    # A line comes before its own sentences, which it covers.
    for number, sentences, start, end, words in sorted({(u["number"], -u["sentences"], u["start"], u["end"], u["words"]) for u in units}):
        if number < after:
            continue
        if number != after:
            runs.append([])
        runs[-1].append((start, end, words, sentences < 0))
        after = number + max(1, -sentences)
    out: list[tuple[int, int]] = []
    for run in runs:
        telling = [i for i, (_, _, words, line) in enumerate(run) if line or words >= least_unit]
        run = run[telling[0] : telling[-1] + 1] if telling else []
        if sum(words for _, _, words, _ in run) >= least_words:
            out.append((run[0][0], run[-1][1]))
        else:
            out += [(start, end) for start, end, _, line in run if line]
    return out


def _runs(least_words: int, least_unit: int):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    @F.arrow_udf("array<struct<start int, length int>>")
    def runs(units: pa.Array) -> pa.Array:
        return pa.array([[{"start": s, "length": e - s} for s, e in _cut_out(row.as_py(), least_words, least_unit)] for row in units], kind)

    return runs


def without_spans(text, spans):
    """Column: ``text`` without the stretches in ``spans``, an ascending array of ``struct<start, length>`` counted from 0."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["start"] + s["length"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substr(text, a + 1, b - a)), "")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 8, least_unit: int = 3) -> DataFrame:
    """``docs`` without lines and passages that occur earlier, and ``removed``: their ``start`` and ``length`` in the old text (in place of a column of that name).

    Earlier means: in a document with a smaller id, or further up in the same
    one. Texts compare without case, punctuation and spacing. A line that occurs
    earlier as a whole line goes, however short. Sentences of other lines go where
    a run of repeated ones has ``least_words`` words or more. In it, sentences of
    fewer than ``least_unit`` words are too common to tell anything, and go only
    between longer ones. Text that occurs nowhere else ends a run and stays.

    All rows stay; a text may end up empty. NULL texts stay NULL. Rows with a
    NULL id are kept whole and not compared. Rows that repeat both id and text count
    as one document, whose copies are treated alike; different texts under one id are
    different documents.
    """
    repeated = _later_occurrences(_hashed_units(docs, id_col, text_col))
    # A document's own units are no more than its text.
    spans = repeated.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end", "words", "number", "sentences")).alias("units"))
    spans = spans.select(F.col("id").alias("_id"), "text_hash", _runs(least_words, least_unit)("units").alias("_removed")).hint("shuffle_hash")
    none = F.array().cast("array<struct<start: int, length: int>>")
    same = (docs[id_col] == spans["_id"]) & (F.xxhash64(docs[text_col]) == spans["text_hash"])
    joined = docs.join(spans, same, "left").withColumn("_removed", F.coalesce("_removed", none))
    text = F.when(F.size("_removed") > 0, without_spans(docs[text_col], F.col("_removed"))).otherwise(docs[text_col])
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed"], F.col("_removed").alias("removed"))
