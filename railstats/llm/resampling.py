"""Weighted sampling of documents that resemble a target collection.

Words, or runs of words, fall into a fixed number of buckets by their checksum. A
bucket's gain tells how much commoner it is in the target texts than in the
documents, and a document's weight is the mean gain of what it holds, looked up in
one array. Random noise with a Gumbel distribution is added, so that the highest
scores are a sample without replacement in which weights act as log-odds.

Where the sample ends is found by quickselect over the whole table: a few random
rows are pivots, one pass counts the rows before and at each of them, and only the
rows between two pivots stay in question. Just the winners are sorted and ranked.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.session import cut_lineage

_PIVOTS = 15
_MOST_WORDS = 1_000_000
# Bytes of words: digits, letters in lower case and all that is not ASCII. Others part words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class _Buckets(dict):
    """Bucket of each word or run of words met before; remembers a bounded number."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.buckets
        return bucket


def _features(text: str | None, longest_run: int) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of up to ``longest_run`` of them."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []
    features = list(words)
    for n in range(2, longest_run + 1):
        features += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return len(words), features


def _bucket_counts(texts: DataFrame, text_col: str, longest_run: int, buckets: int) -> np.ndarray:
    """Features per bucket over all texts. Each task sends one count per bucket."""

    def count(batches):
        bucket, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                features = _features(text.as_py(), longest_run)[1]
                total += np.bincount(np.fromiter(map(bucket.__getitem__, features), np.int64, len(features)), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents, one added to every count."""
    size = len(documents)
    ratio = (target + 1.0) * (documents.sum() + size) / ((documents + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(id_column: Column, seed: str) -> Column:
    """Thousandths of a Gumbel-distributed number that the seed and the id determine."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def kth_key(rows: DataFrame, key: Column, k: int):
    """The ``k``-th smallest value (from 1) of a struct column without equal values, or None if there are fewer.

    ``rows`` is read several times and has to be the same each time.
    """
    low = high = None
    while True:
        inside = rows
        if low is not None:
            inside = inside.where(key > low)
        if high is not None:
            inside = inside.where(key < high)
        drawn = inside.select(key.alias("key")).orderBy(F.rand()).limit(_PIVOTS).collect()
        pivots = [F.struct(*[F.lit(v).alias(n) for n, v in row["key"].asDict().items()]) for row in drawn]
        if not pivots or k < 1:
            return None
        counts = inside.agg(*[F.count_if(key < p) for p in pivots], *[F.count_if(key == p) for p in pivots]).first()
        before, at = counts[: len(pivots)], counts[len(pivots) :]
        order = sorted(range(len(pivots)), key=lambda i: before[i])
        passed = 0
        for i in order:
            if k <= before[i]:
                high = pivots[i]
                break
            if k <= before[i] + at[i]:
                return pivots[i]
            low, passed = pivots[i], before[i] + at[i]
        k -= passed


def with_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their number (from 1) in the given order over the whole table.

    Sorted parts are written out and counted; a row's rank is its place in its part
    plus the sizes of the parts before it.
    """
    placed = cut_lineage(rows.orderBy(*order)).withColumn("rank", F.monotonically_increasing_id())
    part, place = F.shiftright("rank", 33), F.col("rank").bitwiseAND((1 << 33) - 1)
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    return placed.withColumn("rank", F.get(F.lit(before.tolist()).cast("array<long>"), part.cast("int")) + place + 1)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, preferring those that resemble ``target``.

    Returns one row per row of ``docs``: its id, ``n_features`` (runs of up to
    ``longest_run`` words), ``weight``, ``score`` and ``rank`` (1 for the highest
    score, ties to the smaller id; NULL where it wasn't drawn). All texts of both
    tables count for the weights, which don't depend on how the rows are dealt out.

    NULL and empty texts have no features and weight 0. A NULL id gives a NULL
    score, and such a row is never drawn. Rows that repeat an id are drawn one by
    one. An empty target favours rare words only. Other columns are not read.
    """
    gains = bucket_gains(*(_bucket_counts(t, text_col, longest_run, buckets) for t in (docs, target)))
    gains_sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        bucket, gains = _Buckets(buckets), gains_sent.value
        for batch in batches:
            words, counts, weights = [], [], []
            for text in batch.column(1):
                n, features = _features(text.as_py(), longest_run)
                total = int(gains[np.fromiter(map(bucket.__getitem__, features), np.int64, len(features))].sum())
                words.append(n)
                counts.append(len(features))
                weights.append(total // max(1, len(features)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (words, counts, weights))], ["id", "words", "n_features", "weight"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col).mapInArrow(weigh, f"id {id_type}, words long, n_features long, weight long")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + _noise(F.col("id"), seed)))
    # Its place in the stored table tells apart rows that repeat an id.
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    eligible = F.col("id").isNotNull() & (F.col("words") >= least_words)
    key = F.struct((-F.col("score")).alias("score"), F.col("id").alias("id"), F.col("row").alias("row"))
    last = kth_key(scored.where(eligible), key, percent * scored.where(eligible).count() // 100)
    drawn = eligible & (key <= last) if last is not None else F.lit(False)
    ranked = with_rank(scored.where(drawn), F.desc("score"), F.col("id"), F.col("row"))
    found = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)
    return found.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
