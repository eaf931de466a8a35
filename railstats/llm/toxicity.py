"""Toxicity scores from abusive terms, their misspellings and their context.

Terms are learned from labelled documents: whole words, and stems that take many
endings. Levenshtein automata for a group of terms are run over the terms' trie at
once and turned into one transition table, which accepts a term and whatever is one
edit away from it. Words that toxic texts merely use more often are learned too and
count apart. A document's score then follows from how many terms it has, how close
together they are, and whether they stand in quotation marks.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.session import cut_lineage

_DEAD, _START = 0, 1
_SHORTEST_TERM, _SHORTEST_STEM, _LONGEST_PREFIX = 3, 4, 12
_SHORTEST_MISSPELLED = 5
_WINDOW = 20
_FEATURES = 6
# Scripts that put no spaces between words: there a term may start at any letter.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_UNSPACED_RANGES = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF))
_QUOTED = r"\"[^\"]{0,400}\"|«[^»]{0,400}»|[“„‟][^“”]{0,400}[“”]"
_QUOTES = np.array(sorted(map(ord, "\"«»“”„‟")), np.uint32)

_letter_table: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Which of all characters are letters."""
    global _letter_table
    if _letter_table is None:
        _letter_table = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])
    return _letter_table


class TermAutomaton:
    """Deterministic automaton over the letters of one word.

    ``exact`` marks states in which a whole term or a stem has been read,
    ``near`` those one insertion, deletion, replacement or swap of neighbours away from a
    whole term of five letters or more.
    """

    def __init__(self, words: list[str], stems: list[str]):
        self.symbols = {c: i + 1 for i, c in enumerate(sorted(set("".join(words + stems))))}
        # The last entry stands for all characters behind the last symbol.
        self.classes = np.zeros(max(map(ord, self.symbols), default=0) + 2, np.uint8 if len(self.symbols) < 255 else np.uint16)
        for c, i in self.symbols.items():
            self.classes[ord(c)] = i
        children: list[dict[str, int]] = [{}, {}]
        ends: dict[int, str] = {}

        def insert(root: int, term: str, kind: str) -> None:
            for c in term:
                if c not in children[root]:
                    children[root][c] = len(children)
                    children.append({})
                root = children[root][c]
            ends[root] = kind

        # Only terms under node 1 may be misspelled.
        for word in words:
            insert(1 if len(word) >= _SHORTEST_MISSPELLED else 0, word, "word")
        for stem in stems:
            insert(0, stem, "stem")

        def closed(items: set) -> frozenset:
            out = set(items)
            out.update((child, 1, "") for node, edits, _ in items if edits == 0 for child in children[node].values())
            return frozenset(i for i in out if i[1] == 0 or i[2] or (i[0], 0, "") not in out)

        def step(items: frozenset, c: str) -> frozenset:
            out = set()
            for node, edits, awaited in items:
                if node < 0:
                    out.add((node, edits, ""))
                elif awaited:
                    if c == awaited:
                        out.add((node, 1, ""))
                else:
                    if child := children[node].get(c):
                        out.add((-1, 2, "") if ends.get(child) == "stem" and edits == 2 else (child, edits, ""))
                    if edits == 0:
                        out.add((node, 1, ""))
                        for first, child in children[node].items():
                            out.add((child, 1, ""))
                            if c in children[child]:
                                out.add((children[child][c], 1, first))
            return closed(out)

        # Edits 2 stands for terms that must match letter by letter.
        start = closed({(0, 2, ""), (1, 0, "")})
        states, queue = {frozenset(): _DEAD, start: _START}, [start]
        rows = {_DEAD: [0] * (len(self.symbols) + 1)}
        alphabet = ["\0", *self.symbols]
        while queue:
            items = queue.pop()
            row = []
            for c in alphabet:
                after = step(items, c)
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row.append(states[after])
            rows[states[items]] = row
        self.table = np.array([rows[i] for i in range(len(states))], np.int32)
        self.exact, self.near = np.zeros(len(states), bool), np.zeros(len(states), bool)
        for items, i in states.items():
            self.exact[i] = any(n < 0 or (e != 1 and ends.get(n) == "word") for n, e, _ in items)
            self.near[i] = not self.exact[i] and any(e == 1 and not wait and ends.get(n) == "word" for n, e, wait in items)

    def read(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Last state of each word that lies at ``starts`` to ``ends`` in an array of characters."""
        beyond = len(self.classes) - 1
        last = np.full(len(starts), _DEAD, np.int32)
        words, at = np.arange(len(starts)), starts
        states = np.full(len(starts), _START, np.int32)
        while len(words):
            states = self.table[states, self.classes[np.minimum(codes[at], beyond)]]
            at = at + 1
            over = at == ends[words]
            last[words[over]] = states[over]
            on = ~over & (states != _DEAD)
            words, at, states = words[on], at[on], states[on]
        return last


class TermMatcher:
    """Automata for groups of neighbouring terms, so that each table stays small with any number of terms."""

    def __init__(self, words: list[str], stems: list[str], group: int = 100):
        terms = sorted([(w, False) for w in words] + [(s, True) for s in stems])
        parts = [terms[i : i + group] for i in range(0, len(terms), group)]
        self.automata = [TermAutomaton([t for t, stem in part if not stem], [t for t, stem in part if stem]) for part in parts]

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms, and which others are one edit away from one."""
        exact, near = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
        for automaton in self.automata:
            states = automaton.read(codes, starts, ends)
            exact |= automaton.exact[states]
            near |= automaton.near[states]
        return exact, near & ~exact


def _word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of letters; in unspaced scripts, each letter starts one more."""
    letter = np.zeros(len(codes) + 2, np.int8)
    letter[1:-1] = _letters()[codes]
    edges = np.diff(letter)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(starts) and codes.max() >= _UNSPACED_RANGES[0][0]:
        unspaced = np.zeros(len(codes), bool)
        for first, last in _UNSPACED_RANGES:
            unspaced |= (codes >= first) & (codes <= last)
        starts = np.union1d(starts, np.flatnonzero(unspaced & (letter[1:-1] == 1)))
        ends = ends[np.searchsorted(ends, starts, "right")]
    return starts, ends


@dataclass(frozen=True)
class ToxicityModel:
    """Automata of the learned terms, harmless words that look like them, words more frequent in toxic texts, and the weights of ``features``."""

    terms: TermMatcher
    harmless: frozenset[str]
    frequent: TermMatcher
    weights: np.ndarray | None = None

    def features(self, text: str | None) -> list[float]:
        """Terms outside and inside quotation marks, misspelled terms, most terms within 20 words, then terms and frequent words per 100 words."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32) if text else np.empty(0, np.uint32)
        starts, ends = _word_bounds(codes) if len(codes) else (codes, codes)
        if not len(starts):
            return [0.0] * _FEATURES
        exact, near = self.terms.match(codes, starts, ends)
        hits = np.flatnonzero(exact | near)
        frequent = math.log1p(100 * float(self.frequent.match(codes, starts, ends)[0].sum()) / len(starts))
        if not len(hits):
            return [0.0] * (_FEATURES - 1) + [frequent]
        lower = text.lower()
        near = near[hits]
        harmless = np.array([n and lower[starts[i] : ends[i]] in self.harmless for i, n in zip(hits, near, strict=True)])
        hits, near = hits[~harmless], near[~harmless]
        marks = np.flatnonzero(np.isin(codes, _QUOTES))
        before = np.searchsorted(marks, starts[hits])
        quoted = (before % 2 == 1) & (before < len(marks))
        close = np.searchsorted(hits, hits + _WINDOW) - np.arange(len(hits)) if len(hits) else np.zeros(1)
        counts = [(~quoted & ~near).sum(), (quoted & ~near).sum(), (near & ~quoted).sum(), close.max(), 100 * (~quoted).sum() / len(starts)]
        return [math.log1p(float(c)) for c in counts] + [frequent]


def _terms(prefixes: dict[str, tuple[int, int]]) -> tuple[list[str], list[str]]:
    """Whole words and stems from telling prefixes and their (toxic uses, toxic uses as a whole word)."""
    words, stems = set(), set()
    longer_by_one = defaultdict(list)
    for prefix in prefixes:
        longer_by_one[prefix[:-1]].append(prefix)
    for prefix in prefixes:
        if prefix[:-1] in prefixes:
            continue
        while True:
            longer = longer_by_one.get(prefix, [])
            if len(longer) == 1 and prefixes[longer[0]][0] >= 0.98 * prefixes[prefix][0]:
                prefix = longer[0]
            else:
                break
        uses, whole = prefixes[prefix]
        (words if whole >= 0.98 * uses else stems).add(prefix)
    return sorted(words), sorted(stems)


def _evidence(toxic: int, clean: int) -> Column:
    """How clearly a word's uses ``t`` in toxic and ``c`` in clean texts depart from even use (G statistic); negative if clean ones use it more."""
    share = min(max(toxic / max(1, toxic + clean), 1e-9), 1 - 1e-9)
    n = F.col("t") + F.col("c")

    def part(uses: Column, expected: Column) -> Column:
        return F.when(uses > 0, uses * F.log(uses / expected)).otherwise(0.0)

    g = 2 * (part(F.col("t"), n * share) + part(F.col("c"), n * (1 - share)))
    return F.when(F.col("t") > n * share, g).otherwise(-g)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 20_000,
    least_weight: float = 4.0,
    least_frequent_weight: float = 1.1,
    least_evidence: float = 20.0,
) -> ToxicityModel:
    """Learn terms and weights from about ``sample`` labelled documents, chosen by a hash of their id.

    Toxic texts use a term at least e**``least_weight`` times as often as clean ones,
    quotations left out. Words above e**``least_frequent_weight`` count apart, with a weight of
    their own. Either needs ``least_evidence``: chance reaches 20 for about one in 100,000 words.
    Texts of one label teach once if the three smallest hashes of their long words are the
    same, as in near copies, or all words of a text without three long ones.

    Labels other than 0 and 1, labels without a text and texts without a label
    teach nothing. Without any label every score is close to 0.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("toxicity sample"), id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded, so its ids fit every executor.
    labelled = docs.select(id_col, text_col).where(F.col(text_col).isNotNull()).join(F.broadcast(chosen), id_col)
    words = F.array_sort(F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+")))
    long_words = F.array_sort(F.transform(F.filter(words, lambda w: F.length(w) >= 10), lambda w: F.xxhash64(w)))
    same = F.when(F.size(long_words) >= 3, F.xxhash64(F.slice(long_words, 1, 3))).otherwise(F.xxhash64(words))
    labelled = labelled.groupBy(same.alias("key"), F.col("_toxic").alias("toxic")).agg(F.min_by(text_col, id_col).alias("text"))
    labelled = cut_lineage(labelled.select("text", "toxic"))
    toxic, total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    clean = total - toxic

    spoken = F.regexp_replace(F.lower("text"), _QUOTED, " ")
    # Unspaced text gives a piece at each letter. A star marks it, as it may end within a word.
    pieces = F.transform(F.regexp_extract_all(spoken, F.lit(f"(?=([{_UNSPACED}]{{2,6}}))"), F.lit(1)), lambda p: F.concat(p, F.lit("*")))
    spaced = F.split(spoken, rf"[^\p{{L}}]+|[{_UNSPACED}]+")
    uses = labelled.select("toxic", F.explode(F.array_distinct(F.concat(spaced, pieces))).alias("word"))
    uses = cut_lineage(
        uses.where(F.length("word") >= _SHORTEST_TERM).groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    )
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    clear = _evidence(toxic, clean) >= least_evidence
    piece = F.endswith("word", F.lit("*"))
    letters = F.length("word") - piece.cast("int")
    lengths = F.sequence(F.when(piece, 2).otherwise(_SHORTEST_STEM), F.least(letters, F.lit(_LONGEST_PREFIX)))
    prefixes = (
        uses.where(piece | (letters >= _SHORTEST_STEM))
        .select("t", "c", "word", F.when(~piece, letters).alias("letters"), F.explode(lengths).alias("n"))
        .groupBy(F.substr("word", F.lit(1), F.col("n")).alias("prefix"))
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.sum(F.when(F.col("letters") == F.col("n"), F.col("t")).otherwise(0)).alias("whole"))
        .where(clear & (weight >= least_weight))
    )
    words, stems = _terms({r["prefix"]: (r["t"], r["whole"]) for r in prefixes.collect()})
    often = uses.where(~piece & clear & (weight >= least_frequent_weight)).select("word", (weight >= least_weight).alias("telling")).collect()
    # Frequent forms of a stem are words too, so that their misspellings are found.
    forms = {r["word"] for r in often if r["word"].startswith(tuple(stems)) or (r["telling"] and len(r["word"]) < _SHORTEST_STEM)}
    frequent = TermMatcher(sorted({r["word"] for r in often} - forms - {*words}), [])
    terms = TermMatcher(sorted({*words, *forms}), stems)

    @F.arrow_udf("boolean")
    def looks_abusive(words: pa.Array) -> pa.Array:
        text = " ".join(words.to_pylist())
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        gaps = np.flatnonzero(codes == 32)
        return pa.array(terms.match(codes, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(codes)])))[1])

    # Words of the bounded sample that harmless documents use as much as toxic ones.
    harmless = uses.where((F.col("c") > 0) & (F.col("t") * (clean + 1) <= 4 * F.col("c") * (toxic + 1))).where(~piece & looks_abusive("word"))
    model = ToxicityModel(terms, frozenset(r["word"] for r in harmless.select("word").collect()), frequent)
    rows = labelled.select("toxic", _features(model, F.col("text")).alias("x")).collect()
    return ToxicityModel(terms, model.harmless, frequent, _fit([r["x"] for r in rows], [r["toxic"] for r in rows]))


def _fit(x: list[list[float]], y: list[int], ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, constant last, by Newton's method."""
    if not y:
        return np.array([0.0] * _FEATURES + [-30.0])
    x = np.column_stack((np.array(x, float).reshape(-1, _FEATURES), np.ones(len(x))))
    y = np.array(y, float)
    weights = np.zeros(_FEATURES + 1)
    penalty = np.diag([ridge] * _FEATURES + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights = weights + np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def _features(model: ToxicityModel, text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return features.asNondeterministic()(text)


def toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Column with the probability (0 to 1) that a text is toxic; NULL and empty texts get that of a text without terms."""
    weights = model.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([model.features(t.as_py()) for t in texts], float).reshape(-1, _FEATURES)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return score.asNondeterministic()(F.col(text_col))
