"""Fingerprints of texts whose likeness falls with the edits between them.

Every word starts a short run of words. Equal runs are numbered in the order of the
text, and each numbered run has a hash. A part of the fingerprint takes the few runs
whose hashes come first from a point of its own on the circle of all hashes, puts them
back into the order of the text and hashes that sequence. Two texts agree in a part
only if they share these runs, as often and in the same order; so moved text counts
as an edit, unlike with plain sets of runs.

All steps are built-in functions on sorted arrays of numbers, each of which holds a
hash in its upper bits and a place in the text in its lower ones.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACE_BITS = 26
_HASH_BITS = 64 - _PLACE_BITS
# Thai to Lao, Myanmar, Khmer, and kana to Han: written without spaces.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
_TOKEN = rf"[{_UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+"


def _place(x: Column) -> Column:
    return x.bitwiseAND((1 << _PLACE_BITS) - 1)


def _hash(x: Column) -> Column:
    return F.shiftright(x, _PLACE_BITS)


def _packed(h: Column, place: Column) -> Column:
    return F.shiftleft(h, _PLACE_BITS).bitwiseOR(place)


def _positions(array: Column, condition) -> Column:
    """Positions (from 0) in ``array`` that meet ``condition``, in ascending order."""
    every = F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(every, condition)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, or with a number behind it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in chain([wish], (f"{wish}{i}" for i in count(2))) if n.lower() not in taken)


def add_fingerprint(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint", width: int = 2, picks: int = 2, parts: int = 32
) -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` in column ``name`` (in place of one of that name).

    It has ``parts`` (a power of two) groups of four hexadecimal digits, each from
    ``picks`` runs of ``width`` words. Case, spacing and punctuation have no effect.
    Characters of scripts without spaces count as words. Texts without a word, and
    NULL, have an empty fingerprint.
    """
    if parts < 2 or parts & (parts - 1):
        raise ValueError("parts must be a power of two")
    step = free_name(docs, "runs")
    x = F.col(step)
    # Each expression that reads a step more than once needs that step as a column.
    df = docs.withColumn(step, F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_TOKEN), F.lit(0)))
    df = df.withColumn(
        step,
        F.sort_array(F.transform(x, lambda t, i: _packed(F.xxhash64(t, *(F.get(x, i + n) for n in range(1, width))), i.cast("long") + 1))),
    )

    # Equal runs now lie side by side, in the order of the text. The first keeps its hash.
    def repeats(a: Column, i: Column) -> Column:
        return (i > 0) & (_hash(a) == _hash(F.get(x, i - 1)))

    again = free_name(df, "again")
    df = df.withColumn(again, F.filter(x, repeats)).withColumn(step, F.filter(x, lambda a, i: ~F.coalesce(repeats(a, i), F.lit(False))))
    y = F.col(again)
    starts = free_name(df, "starts")
    df = df.withColumn(starts, _positions(y, lambda i: (i == 0) | (_hash(F.get(y, i)) != _hash(F.get(y, i - 1)))))
    s = F.col(starts)
    numbered = F.transform(
        s,
        lambda at, i: F.transform(
            F.sequence(at, F.coalesce(F.get(s, i + 1), F.size(y)) - 1),
            lambda j: _packed(F.xxhash64(_hash(F.get(y, j)), j - at), _place(F.get(y, j))),
        ),
    )
    df = df.withColumn(step, F.sort_array(F.concat(x, F.flatten(numbered)))).drop(again, starts)

    # Places start at 1, so no run equals a point.
    points = F.array(*[F.lit(i << (64 - parts.bit_length() + 1)) for i in range(-parts // 2, parts // 2)])
    mixed, found = free_name(df, "mixed"), free_name(df, "found")
    m = F.col(mixed)
    df = df.withColumn(mixed, F.sort_array(F.concat(x, points)))
    df = df.withColumn(found, _positions(m, lambda i: _place(F.get(m, i)) == 0)).drop(mixed)

    def part(at: Column, i: Column) -> Column:
        picked = [F.get(x, (at - i + n) % F.size(x)) for n in range(picks)]
        in_order = F.sort_array(F.array(*[F.shiftleft(_place(p), _HASH_BITS).bitwiseOR(_hash(p).bitwiseAND((1 << _HASH_BITS) - 1)) for p in picked]))
        return F.lpad(F.hex(F.xxhash64(F.transform(in_order, lambda p: p.bitwiseAND((1 << _HASH_BITS) - 1))).bitwiseAND(0xFFFF)), 4, "0")

    joined = F.when(F.size(x) > 0, F.array_join(F.transform(found, part), " ")).otherwise("")
    return df.withColumn(name, F.lower(joined)).drop(*{step, found} - {name})


def likeness(one: Column, other: Column, picks: int = 2) -> Column:
    """About the share (0 to 1) of text that two texts have in common in the same order, by their fingerprints.

    Fingerprints have to be made with equal settings. An empty one is like another
    empty one and unlike all others; NULL gives NULL.
    """
    same = F.zip_with(F.split(one, " "), F.split(other, " "), lambda a, b: F.when(a == b, 1.0).otherwise(0.0))
    agreeing = F.aggregate(same, F.lit(0.0), lambda a, b: a + b) / F.size(same)
    # All picked runs of a part are shared: a power of the share of runs in either text that both have.
    shared = F.pow(agreeing, F.lit(1 / picks))
    return 2 * shared / (1 + shared)
