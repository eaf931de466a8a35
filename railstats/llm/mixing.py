"""Mixing of documents to target shares of tokens by source, language and topic.

Tokens are summed per combination of source, language and topic. Iterative
proportional fitting then scales these sums until each source, language and
topic has its target share. The scale of a combination is the weight of its
documents; a document is kept with a probability in proportion to it, at most 1,
so no document is repeated. What combinations of few tokens lack for their weight,
others make up, so rare values don't decide how much of the rest stays.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.session import cut_lineage

NO_VALUE = "(none)"

# Words that tell a topic; each word belongs to one.
TOPIC_WORDS = {
    "legal": ("license", "licence", "copyright", "rights", "terms", "warranty", "lizenz", "licencia"),
    "technical": ("password", "token", "function", "return", "import", "server", "http", "https", "code"),
    "contact": ("email", "phone", "address", "telefon", "adresse", "correo", "example"),
}


def keyword_topic(text: Column, topics: Mapping[str, Sequence[str]] = TOPIC_WORDS, otherwise: str = "general") -> Column:
    """The topic most of whose words occur in ``text``; of equal counts the first by name.

    Texts without such a word, and NULL, belong to ``otherwise``.
    """
    names = {word: topic for topic, words in topics.items() for word in words}
    words = F.regexp_extract_all(text, F.lit(r"(?i)\b(?:" + "|".join(names) + r")\b"), F.lit(0))
    topic_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    counts = F.transform(
        F.array(*map(F.lit, sorted(topics))),
        lambda topic: F.struct(F.size(F.filter(words, lambda w: topic_of[F.lower(w)] == topic)).alias("n"), topic.alias("topic")),
    )
    best = F.reduce(counts, F.struct(F.lit(0).alias("n"), F.lit(otherwise).alias("topic")), lambda a, b: F.when(b["n"] > a["n"], b).otherwise(a))
    return F.when(F.size(words) > 0, best["topic"]).otherwise(F.lit(otherwise))


def rake(sums: np.ndarray, targets: Sequence[np.ndarray], rounds: int = 1000, tolerance: float = 1e-9) -> np.ndarray:
    """Scale an array until its sums along each axis reach the target shares.

    Targets that the zeros of the array make impossible are met as closely as
    the last round leaves them.
    """
    fitted = sums / sums.sum()
    for _ in range(rounds):
        off = 0.0
        for axis, target in enumerate(targets):
            now = fitted.sum(axis=tuple(i for i in range(fitted.ndim) if i != axis))
            scale = np.divide(target, now, out=np.zeros_like(now), where=now > 0)
            off = max(off, np.abs(now - target).max())
            fitted = fitted * scale.reshape([-1 if i == axis else 1 for i in range(fitted.ndim)])
        if off < tolerance:
            break
    return fitted


def tempered(shares: np.ndarray, exponent: float) -> np.ndarray:
    """Shares drawn towards equality: exponent 1 keeps them, 0 makes them equal."""
    raised = np.where(shares > 0, shares, 0) ** exponent * (shares > 0)
    return raised / raised.sum()


def sampling_scale(above: Callable[[float], tuple[float, float]], keep: float | None, missing: float = 0.01) -> float:
    """Factor that turns wanted shares per token into probabilities, which are then cut to 1.

    ``above`` gives the tokens and the wanted share of all combinations that want
    more than so much per token. With ``keep``, that share of all tokens is kept, or
    all that are wanted. Without it, as many as leave out at most the share
    ``missing`` of the wanted mixture.
    """
    tokens, wanted = above(-1.0)
    if keep is None:
        level = 0.0
        while True:
            full, share = above(level)
            higher = (share - missing * wanted) / full if full else level
            if higher <= level * (1 + 1e-9):
                return 1 / level
            level = higher
    scale, full, share = 0.0, 0.0, 0.0
    while wanted - share > 1e-12 * wanted:
        higher = (keep * tokens - full) / (wanted - share)
        if higher <= scale * (1 + 1e-9):
            return scale
        scale = higher
        full, share = above(1 / scale)
    return 1e300


def _weights_of_many(
    cells: DataFrame,
    by: Sequence[str],
    targets: Mapping[str, Mapping[str, float]] | None,
    exponent: float,
    keep: float | None,
    rounds: int = 1000,
    tolerance: float = 1e-9,
) -> DataFrame:
    """The probabilities of ``mixture_weights`` with the sums kept in Spark tables, for any number of them."""
    cells = cut_lineage(cells.withColumn("_fitted", F.col("tokens").cast("double")))
    wanted = {}
    for c in by:
        own = cells.groupBy(c).agg(F.sum("_fitted").alias("_own"))
        if targets and c in targets:
            given = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in targets[c].items()], f"`{c}` string, _share double")
            own = own.join(given, c, "left").select(c, F.coalesce("_share", F.lit(0.0)).alias("_share"))
        else:
            own = own.select(c, F.pow("_own", F.lit(exponent)).alias("_share"))
        own = cut_lineage(own)
        total = own.agg(F.sum("_share")).first()[0]
        if not total > 0:
            raise ValueError(f"no target for any value of {c}")
        wanted[c] = own.withColumn("_share", F.col("_share") / total)
    before = float("inf")
    for _ in range(rounds):
        off = 0.0
        for c in by:
            now = cut_lineage(cells.groupBy(c).agg(F.sum("_fitted").alias("_now")).join(wanted[c], c))
            off = max(off, now.agg(F.max(F.abs(F.col("_now") - F.col("_share")))).first()[0])
            scale = now.select(c, F.when(F.col("_now") > 0, F.col("_share") / F.col("_now")).otherwise(0.0).alias("_scale"))
            cells = cut_lineage(cells.join(scale, c).withColumn("_fitted", F.col("_fitted") * F.col("_scale")).drop("_scale"))
        # Targets that can't be met together stay off by the same amount.
        if off < tolerance or abs(before - off) < tolerance:
            break
        before = off

    def above(level: float) -> tuple[float, float]:
        found = cells.where(F.col("_fitted") > level * F.col("tokens")).agg(F.sum("tokens"), F.sum("_fitted")).first()
        return float(found[0] or 0), float(found[1] or 0)

    probability = F.least(F.lit(1.0), F.lit(sampling_scale(above, keep)) * F.col("_fitted") / F.col("tokens"))
    return cells.select(*by, "tokens", probability.alias("probability"))


def mixture_weights(
    docs: DataFrame,
    by: Sequence[str],
    tokens: str,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    exponent: float = 0.9,
    keep: float | None = None,
    most_cells: int = 1_000_000,
) -> DataFrame:
    """One row per combination of the columns ``by``: its ``tokens`` and the ``probability`` to keep a document.

    ``targets`` gives wanted shares per column and value; values it leaves out
    get nothing. Columns without targets aim at their own shares raised to
    ``exponent``. ``keep`` is the share of tokens to keep; see ``sampling_scale``.
    Up to ``most_cells`` sums are fitted on the driver and marked for a broadcast;
    more stay in Spark tables.
    """
    spark = docs.sparkSession
    summed = docs.groupBy(*by).agg(F.sum(tokens).alias("tokens")).where("tokens > 0")
    cells = summed.limit(most_cells + 1).toPandas()
    if len(cells) > most_cells:
        return _weights_of_many(summed, by, targets, exponent, keep)
    schema = ", ".join([f"`{c}` string" for c in by] + ["tokens long", "probability double"])
    if cells.empty:
        return spark.createDataFrame([], schema)
    codes, values = zip(*(np.unique(cells[c].astype(str), return_inverse=True)[::-1] for c in by), strict=True)
    shape = [len(v) for v in values]
    if np.prod(shape, dtype=float) > 100 * most_cells:
        return _weights_of_many(summed, by, targets, exponent, keep)
    sums = np.zeros(shape)
    sums[codes] = cells["tokens"]
    wanted = []
    for axis, column in enumerate(by):
        own = sums.sum(axis=tuple(i for i in range(len(by)) if i != axis))
        if targets and column in targets:
            shares = np.array([targets[column].get(v, 0.0) for v in values[axis]], float)
            if not shares.sum() > 0:
                raise ValueError(f"no target for any value of {column}")
            wanted.append(shares / shares.sum())
        else:
            wanted.append(tempered(own / own.sum(), exponent))
    fitted, tokens_of = rake(sums, wanted)[codes], sums[codes]

    def above(level: float) -> tuple[float, float]:
        more = fitted > level * tokens_of
        return float(tokens_of[more].sum()), float(fitted[more].sum())

    cells["probability"] = np.minimum(1.0, sampling_scale(above, keep) * fitted / tokens_of)
    return F.broadcast(spark.createDataFrame(cells.astype({"tokens": "int64"}), schema))


def mix_sources(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    exponent: float = 0.9,
    keep: float | None = None,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Documents sampled so that tokens reach the target shares of source, language and topic.

    Returns the columns of ``docs`` and ``mix`` (in place of a column of that name), a struct of ``topic``,
    ``tokens`` (words, one at least) and ``probability``. ``targets`` may have the keys
    ``source``, ``lang`` and ``topic``. ``keep`` is the share of all tokens to keep;
    without it the targets decide, but for 1 % of the mixture. The choice depends on the id, the text
    and ``seed`` alone, so a repeated run and repeated rows fare alike. NULL
    sources and languages count as a value named ``(none)``; NULL and empty texts
    as one token.
    """
    text = F.coalesce(text_col, F.lit(""))
    described = docs.select(
        "*",
        F.struct(
            F.coalesce(F.col(source_col).cast("string"), F.lit(NO_VALUE)).alias("source"),
            F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_VALUE)).alias("lang"),
            keyword_topic(F.col(text_col)).alias("topic"),
            (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("long").alias("tokens"),
        ).alias("_traits"),
    )
    weights = mixture_weights(described.select("_traits.*"), ["source", "lang", "topic"], "tokens", targets, exponent, keep)
    weights = weights.select(F.struct("source", "lang", "topic").alias("_cell"), F.col("probability").alias("_probability"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 30)) / float(1 << 30)
    return (
        described.join(weights, F.struct("_traits.source", "_traits.lang", "_traits.topic") == F.col("_cell"))
        .where(drawn < F.col("_probability"))
        .select(*[c for c in docs.columns if c != "mix"], F.struct("_traits.topic", "_traits.tokens", F.col("_probability").alias("probability")).alias("mix"))
    )
