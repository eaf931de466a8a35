"""Language proportions of a document by mixture inference.

A text is seen as words drawn from several languages. Each learned language
gives a word a likelihood from its character trigrams; expectation-maximisation
finds the proportions of the languages that explain all words best. Sets of one,
two, ... languages compete by likelihood minus a penalty for each language, so
that chance similarities add no language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_GRAM_BITS = 16
_CHARS_AT_ONCE = 1 << 20
_ROUNDS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Logarithms of trigram probabilities: one row per hashed trigram, one column per language."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def _letters(text: str | None) -> str:
    """The words of a text in lower case; none if it has no letter, only numbers such as ½ or Ⅳ."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    return words if any(map(str.isalpha, words)) else ""


def _trigrams(text: str) -> np.ndarray:
    """Hashed trigram around each character; a text's ends count as spaces."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - _GRAM_BITS)


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_per_language: int = 2000, key_col: str = "doc_id"
) -> LanguageModel:
    """Trigram probabilities of every value of ``lang_col``.

    Fits on about ``sample_per_language`` rows of each language, chosen by a hash
    of ``key_col``. Rows whose text or language is NULL teach nothing;
    if no row is left, the model has no language and finds none.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel((), np.empty((1 << _GRAM_BITS, 0), np.float32))
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / sizes[k]))])
    chosen = F.pmod(F.xxhash64(F.lit("language sample"), key_col), F.lit(1_000_000)) < share[F.col(lang_col)] * 1_000_000

    def count(batches):
        totals = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = totals.setdefault(lang, np.zeros(1 << _GRAM_BITS, np.int64))
                if letters := _letters(text):
                    counts += np.bincount(_trigrams(letters), minlength=len(counts))
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen, "n": counts[seen]})

    grams = labelled.where(chosen).select(F.col(lang_col).cast("string"), text_col).mapInArrow(count, "lang string, gram long, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((1 << _GRAM_BITS, len(languages)), 0.5)
    names = {str(lang): i for i, lang in enumerate(languages)}
    columns = np.array([names[lang] for lang in table.column("lang").to_pylist()], np.int64)
    counts[table.column("gram").to_numpy(), columns] += table.column("n").to_numpy()
    return LanguageModel(tuple(map(str, languages)), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _proportions(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once.

    ``likely`` holds a row of language likelihoods per word; a document's words
    begin at ``starts``. Returns proportions and the log-likelihood per document.
    """
    shares = start
    for _ in range(_ROUNDS):
        of_words = likely * np.repeat(shares, sizes, axis=0)
        of_words /= of_words.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(of_words, starts, axis=0) / sizes[:, None]
    total = (likely * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(total), starts)


def _infer(model: LanguageModel, texts: list[str], penalty: float) -> np.ndarray:
    """Language proportions of texts that all have letters; languages outside the chosen set have 0."""
    joined = " ".join(texts)
    grams = _trigrams(joined)
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
    of_words = np.add.reduceat(model.log_probability[grams], np.concatenate(([0], spaces + 1)), axis=0)
    # The floor keeps a single odd word from ruling a language out.
    likely = np.maximum(np.exp(of_words - of_words.max(axis=1, keepdims=True)), 1e-6)
    sizes = np.array([text.count(" ") + 1 for text in texts])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    n = len(model.languages)
    everything, _ = _proportions(likely, starts, sizes, np.full((len(texts), n), 1 / n, np.float32))
    rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
    best, best_score = None, None
    for k in range(1, n + 1):
        allowed = np.where(rank < k, everything + 1e-6, 0).astype(np.float32)
        shares, fit = _proportions(likely, starts, sizes, allowed / allowed.sum(axis=1, keepdims=True))
        score = fit - penalty * k * np.log(sizes + 1)
        if best is None:
            best, best_score = shares, score
        else:
            better = score > best_score
            best = np.where(better[:, None], shares, best)
            best_score = np.where(better, score, best_score)
    return best


def language_shares(model: LanguageModel, text_col: str = "text", penalty: float = 1.0) -> Column:
    """Column ``struct<lang, score, languages array<struct<lang, share>>>`` for a text column.

    ``lang`` is the language with the largest share of the text's words (of equal
    shares the first by name), ``score`` that share, ``languages`` the chosen set
    by falling share. NULL texts and texts without a letter (all texts, if the model has no language) get ``und``, 0 and an
    empty list. Whole texts are read, however long.
    """
    names = np.array(model.languages)
    kind = pa.struct(
        [("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))]
    )

    @F.arrow_udf("lang string, score double, languages array<struct<lang string, share double>>")
    def infer(texts: pa.Array) -> pa.Array:
        out = [{"lang": UNDETERMINED, "score": 0.0, "languages": []}] * len(texts)
        waiting, size = [], 0

        def settle():
            shares = np.minimum(_infer(model, [text for _, text in waiting], penalty), 1).astype(float)
            for (at, _), row in zip(waiting, shares, strict=True):
                order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0]
                found = [{"lang": str(names[i]), "share": float(row[i])} for i in order]
                out[at] = {"lang": found[0]["lang"], "score": found[0]["share"], "languages": found}

        for at, text in enumerate(texts):
            if len(names) and (letters := _letters(text.as_py())):
                waiting.append((at, letters))
                size += len(letters)
                if size >= _CHARS_AT_ONCE:
                    settle()
                    waiting, size = [], 0
        if waiting:
            settle()
        return pa.array(out, kind)

    # Marked so that Spark evaluates it once, not again in each filter on its result.
    return infer.asNondeterministic()(F.col(text_col))
