"""Resampling against a plain version, and fingerprints of edited texts, on small made-up rows."""

import re
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from railstats.llm.fingerprints import add_fingerprint, likeness
from railstats.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, score string"


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 300, n))


def features(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [*found, *(" ".join(pair) for pair in zip(found, found[1:]))]


def test_resampling_equals_a_plain_version(spark):
    texts = [(i, words(i, 10 + i % 30)) for i in range(300)] + [(300, None), (301, ""), (302, "ÅÄ Éa-B_c 1.5 \U0001F600x"), (303, words(1, 40_000))]
    target = [words(i, 50) for i in range(3)] + [None]
    found = resample(
        spark.createDataFrame([(*t, 1, "x") for t in texts], SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), longest_run=2, buckets=500
    )
    counts = [np.bincount([crc32(f.encode()) % 500 for t in side for f in features(t)], minlength=500).tolist() for side in ([t for _, t in texts], target)]
    total, of_target = map(sum, counts)
    gains = [floor(1000 * log((t + 1) * (total + 500) / ((s + 1) * (of_target + 500)))) for s, t in zip(*counts)]
    rows = {}
    for i, text in texts:
        own = [gains[crc32(f.encode()) % 500] for f in features(text)]
        weight = sum(own) // len(own) if own else 0
        noise = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(own), weight, weight + floor(-1000 * log(-log((noise + 0.5) / 2**32))))
    long = sorted((-rows[i][2], i) for i, text in texts if len(WORD.findall(text or "")) >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(long[: len(long) // 10])}
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()} == {i: (*rows[i], ranks.get(i)) for i in rows}


def test_repeated_and_missing_ids_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(1, words(1, 30), 1, "x")] * 15 + [(None, words(2, 30), 1, "x")] * 5, SCHEMA)
    found = resample(docs, docs.limit(0), percent=40).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5, 6] and all(r["rank"] is None for r in found if r.doc_id is None)
    assert resample(docs.limit(0), docs).count() == 0


def near(spark, pairs):
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, text string, other string").withColumn("runs", F.lit("kept"))
    both = add_fingerprint(add_fingerprint(docs), "other", "fingerprint2")
    assert all(r.runs == "kept" for r in both.collect())
    return [r[0] for r in both.orderBy("id").select(likeness(F.col("fingerprint"), F.col("fingerprint2"))).collect()]


def test_likeness_falls_with_edits_and_moves(spark):
    text = " ".join(f"v{i}" for i in np.random.default_rng(1).permutation(2000))
    parts = text.split(" ")
    swapped = " ".join(w for i in range(0, 2000, 20) for w in parts[i + 10 : i + 20] + parts[i : i + 10])
    half = " ".join([*parts[:1000], *(f"x{i}" for i in range(1000))])
    same, quarter_gone, half_gone, moved, other = near(
        spark, [(text, text.upper()), (text, " ".join(parts[:1500])), (text, half), (text, swapped), (text, words(3, 500))]
    )
    assert same == 1 > quarter_gone > half_gone > other == 0 and abs(half_gone - 0.5) < 0.2 and moved < 1


def test_odd_texts_have_fingerprints(spark):
    repeated = "again " * 50_000
    assert near(spark, [("", None), ("!!", ""), ("one", "One."), ("one", "two"), ("", "one"), (repeated, repeated), ("語彙の本", "語彙の木")])[:6] == [1, 1, 1, 0, 0, 1]
