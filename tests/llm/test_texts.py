"""Operators on texts against plain versions, on small made-up rows with odd ones among them."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railstats.llm.languages import language_shares, learn_languages
from railstats.llm.mixing import mix_sources, mixture_weights, rake
from railstats.llm.packing import WordEncoder, binary_pieces, pack_documents
from railstats.llm.preferences import format_preferences
from railstats.llm.pseudonyms import pseudonymise
from railstats.llm.repeated_passages import remove_repeats
from railstats.llm.shingles import bands_and_rows
from railstats.llm.similar_texts import one_per_class, similar_texts
from railstats.llm.toxicity import TermAutomaton, learn_toxicity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_links int, mix int, removed int"


def table(spark, texts, lang="en"):
    rows = [(i, t, lang, f"s{i % 3 if i else 0}", 1, 2, 3) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    base, long = words(1, 60), words(2, 30_000)
    near = [*base[:30], "other", *base[31:]]
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(words(3, 60))), (4, None), (5, ""), (6, "!!"), (7, "Two words"),
             (8, "two, WORDS"), (9, " ".join(long)), (10, " ".join(long[5:])), (3, " ".join(words(3, 60))), (None, " ".join(words(4, 40)))]
    return table(spark, texts)


def test_similar_texts_match_brute_force(odd_docs):
    rows = [(r.doc_id, re.findall(r"\w+", (r.text or "").lower())) for r in odd_docs.collect()]
    sets = [(i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    expected = sorted(
        (str(i), sum(bool(a & b) and len(a & b) >= 0.8 * len(a | b) for k, (_, b) in enumerate(sets) if k != at)) for at, (i, a) in enumerate(sets)
    )
    found = similar_texts(odd_docs).collect()
    assert sorted((str(r.id), r.n_links) for r in found) == expected
    assert {r.id: r.class_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, None: None}


def test_one_document_of_each_class_stays(odd_docs):
    kept = one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, [1, 3, 4, 5, 6, 7, 9, None]))
    assert one_per_class(odd_docs.limit(0)).count() == 0
    renamed = odd_docs.withColumnsRenamed({"n_links": "id", "mix": "_id", "removed": "row"})
    assert one_per_class(renamed).count() == 8


def test_pseudonyms_of_many_formats(spark):
    # All values are made up for the test.
    values = ["12/25/2024", "02/29/2024", "25/12/2024", "+12125550100", "06 12 34 56 78", "+46 70 123 45 67", "070-123 45 67", "+33 6 12 34 56 78", "jörg@example.org", "иван.п@example.org"]
    plain = ["on 12/32/2024 and 13/13/2024", "02/29/2023", "1 200 30 4", "12.25.2024", "rows 10 20 30 40", "3 + 4", "år 2024, 0.25"]
    rows = pseudonymise(table(spark, enumerate([f"({v}) {v}." for v in values] + plain)), "k").orderBy("doc_id").collect()

    def shape(text):
        return re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "0", text))

    for value, row in zip(values, rows):
        new = row.text[1:].split(")")[0]
        assert row.text == f"({new}) {new}." and new != value and shape(new) == shape(value)
        assert "@" not in value or all(a != b for a, b in zip(new.split("@")[0][:1], value))
    assert int(rows[0].text[4:6]) > 12 and rows[1].text.startswith("(02/29/") and int(rows[1].text[7:11]) % 4 == 0
    assert [r.text for r in rows[len(values) :]] == plain


def test_month_first_dates_stay_different(spark):
    days = [f"{d:%m/%d/%Y}" for d in np.arange("2023-01-01", "2025-01-01", dtype="datetime64[D]").tolist()]
    assert pseudonymise(table(spark, enumerate(days)), "k").select("text").distinct().count() == len(days)


def test_bands_reach_the_recall():
    bands, rows = bands_and_rows(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for the test.
    text = "a.b1@mail.example.com 4111-1111-1111-1111 4111111111111111 2024-02-29 078-05-1120 10.0.0.7 +1 (212) 555-0100 DE89370400440532013000"
    rows = pseudonymise(table(spark, [(1, text), (2, text.upper()), (3, "4111111111111112 2023-02-30 v4.0. 3."), (4, None), (5, "")]), "k").collect()
    new = rows[0].text.split(" ")
    assert not set(new) & set(text.split(" ")) - {"+1"}
    assert new[1].replace("-", "") == new[2] and new[0].endswith("@mail.example.com")
    assert sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(new[2][::-1])) % 10 == 0
    assert re.fullmatch(r"(19|20)\d\d-\d\d-\d\d", new[3]) and np.datetime64(new[3])
    account = new[-1][4:] + new[-1][:4]
    assert int("".join(str(int(c, 36)) for c in account)) % 97 == 1
    assert [r.text for r in rows[2:]] == ["4111111111111112 2023-02-30 v4.0. 3.", None, ""]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, not real accounts.
    texts = [(1, "BE68 5390 0754 7034 BIC GEBABEBB"), (2, "BE68539007547034 EUR 12"), (3, "AT61 1904 3002 3457 3201 BIC X")]
    new = {r.doc_id: r.text for r in pseudonymise(table(spark, texts), "k").collect()}
    assert new[1].endswith(" BIC GEBABEBB") and new[2].endswith(" EUR 12") and new[3].endswith(" BIC X")
    assert new[1][:19].replace(" ", "") == new[2][:16] != "BE68539007547034"
    assert new[3][:24] != texts[2][1][:24]


def test_pseudonyms_never_collide(spark):
    days = spark.range(2000).select(F.date_add(F.lit("2001-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    assert pseudonymise(days, "k").distinct().count() == 2000


def test_raking_reaches_the_targets():
    fitted = rake(np.array([[10.0, 1], [5, 20]]), [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose(fitted.sum(axis=1), 0.5) and np.allclose(fitted.sum(axis=0), [0.3, 0.7])


def test_mixture_moves_sources_to_their_targets(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "'one two three' text", "cast(null as string) lang", "if(id % 10 < 8, 'big', 'small') source", "1 mix"
    )
    mixed = mix_sources(docs, {"source": {"big": 1, "small": 1}})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == 4000 and abs(sizes["big"] - 4000) < 300
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_stray_source_leaves_the_mixture_alone(spark):
    docs = spark.range(20_001).selectExpr("id doc_id", "'one two three' text", "'en' lang", "if(id = 0, 'stray', 'big') source")
    assert mix_sources(docs).count() > 19_000
    assert abs(mix_sources(docs, keep=0.8).count() - 16_000) < 300


def test_many_combinations_get_the_same_probabilities(spark):
    rows = spark.createDataFrame([("a", "x", 40), ("a", "y", 40), ("b", "x", 20), ("b", "y", 21)], "s string, l string, n long")
    few, many = ({(r.s, r.l): r.probability for r in mixture_weights(rows, ["s", "l"], "n", {"l": {"x": 1, "y": 2}}, keep=0.7, most_cells=n).collect()} for n in (99, 1))
    assert few.keys() == many.keys() and all(abs(few[k] - many[k]) < 1e-6 for k in few)


def test_pieces_are_powers_of_two_and_hold_every_id(spark, odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), file).collect()
    for row in odd_docs.where("doc_id is not null").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert binary_pieces(11, 4) == [(0, 4), (4, 4), (8, 2), (10, 1)]


def test_word_lookup_equals_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for text in ("It's A.B, c.. d?. x. Y,", "ΣΑΣ. ﬁ İstanbul.", "a_. _. ,. can't. x\x1cy. ", "12. ². Ⅳ. é́.", ""):
        assert encoder(text) == encoder._ids([text])[0] and zlib.crc32(encoder(text)) == zlib.crc32(encoder(text))


def test_languages_and_their_shares(spark):
    english, german = "the cat and the dog went with this thing there", "der hund und die katze gehen nicht mit einer maus"
    docs = table(spark, [(i, english) for i in range(9)]).unionByName(table(spark, [(i, german) for i in range(9)], "de"))
    model = learn_languages(docs.unionByName(table(spark, [(99, "x"), (98, None)], None)))
    texts = table(spark, [(1, english * 3), (2, german), (3, f"{english} {english} {german}"), (4, None), (5, "12 !"), (6, ""), (7, "½ ² Ⅳ")])
    found = {r.doc_id: r.f for r in texts.select("doc_id", language_shares(model).alias("f")).collect()}
    assert [found[i].lang for i in range(1, 8)] == ["en", "de", "en", "und", "und", "und", "und"]
    assert len(found[1].languages) == 1 and abs(found[3].score - 2 / 3) < 0.1
    none = learn_languages(docs.limit(0))
    assert texts.select(language_shares(none).alias("f")).where("f.lang != 'und'").count() == 0


def distance(a, b):
    """Edits between two words; a swap of neighbours is one."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_automaton_accepts_one_edit():
    terms, random = ["rotten", "nasty", "awful"], np.random.default_rng(3)
    automaton = TermAutomaton(terms, [])
    for _ in range(2000):
        word = list(terms[random.integers(3)])
        for _ in range(random.integers(0, 3)):
            at = random.integers(len(word))
            word[at : at + random.integers(0, 2)] = random.choice(list("abnorstuwy"), random.integers(0, 2)).tolist()
        if word := "".join(word):
            state = automaton.read(np.frombuffer(word.encode("utf-32-le"), np.uint32), np.array([0]), np.array([len(word)]))[0]
            least = min(distance(word, t) for t in terms)
            assert (bool(automaton.exact[state]), bool(automaton.near[state])) == (least == 0, least == 1), word


def test_toxicity_finds_terms_and_misspellings(spark):
    # Mild made-up insults stand for abuse.
    texts = [(i, " ".join([*words(i, 30), *(["rotten", "nasty"] if i % 4 == 0 else ["lovely"])])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7777, 0)], "doc_id long, toxic int")
    model = learn_toxicity(table(spark, texts), labels)
    new = table(spark, [(1, "you rotten nasty w1 w2 thing"), (2, "w5 lovely w6"), (3, None), (4, "")])
    scores = {r.doc_id: r.s for r in new.select("doc_id", toxicity(model).alias("s")).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[4])
    empty = learn_toxicity(table(spark, texts[:1]).limit(0), labels.limit(0))
    assert new.select(toxicity(empty).alias("s")).where("s > 0.01").count() == 0


def test_terms_in_letters_of_other_planes_are_learned(spark):
    # A mild insult in mathematical bold letters stands for disguised abuse.
    term = "".join(chr(0x1D41A + ord(c) - 97) for c in "rotten")
    texts = [(i, " ".join([*words(i, 30), *([term] if i % 4 == 0 else [])])) for i in range(400)]
    model = learn_toxicity(table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert model.features(f"you {term}")[0] > 0 == model.features("you lovely \U0010FFFF")[0]


def test_every_telling_term_is_learned(spark):
    # Made-up words stand for abuse.
    terms = [f"{a}{b}{c}{d}" for a in "bdfgklmn" for b in "aeiou" for c in "prst" for d in ("ax", "ox")]
    texts = [(i, " ".join([*words(i, 30), *(terms if i % 4 == 0 else [])])) for i in range(400)]
    model = learn_toxicity(table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert len(terms) > 300 and all(model.features(t)[0] > 0 for t in terms)


def test_misspelled_forms_of_a_stem_are_found(spark):
    # Mild made-up insults stand for abuse.
    texts = [(i, " ".join([*words(i, 30), *([("rotter", "rotters")[i // 4 % 2]] if i % 4 == 0 else [])])) for i in range(400)]
    model = learn_toxicity(table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert all(model.features(w)[2] > 0 for w in ("rottre", "roters")) and model.features("rotterish")[0] > 0


def test_short_unspaced_and_quoted_terms_are_learned(spark):
    # Mild made-up insults stand for abuse. Every third clean text quotes one of them, and some use "grumpy" too.
    def text(i):
        if i % 4 == 0:
            return ["oaf", f"{'你他她我'[i // 4 % 4]}是笨蛋{'吧啊了'[i // 4 % 3]}", "rotten", "grumpy"]
        return ['He said "you rotten thing" to me', "今天天气很好", *(["grumpy"] if i % 10 == 1 else [])]

    texts = [(i, " ".join([*words(i, 30), *text(i)])) for i in range(400)]
    model = learn_toxicity(table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert all(model.features(t)[0] > 0 for t in ("oaf", "他是笨蛋", "rotten"))
    assert model.features("今天很好")[0] == model.features("grumpy")[0] == 0 < model.features("grumpy")[5]


def test_texts_that_share_a_long_word_all_teach(spark):
    # Made-up words stand for abuse; each has its own texts, and all texts share one long word.
    terms = ["rotten", "nasty", "awful", "beastly"]
    names = ["".join(chr(97 + int(d)) for d in str(10_000 + i)) for i in range(400)]
    texts = [(i, f"{names[i]} international {terms[i // 4 % 4] if i % 4 == 0 else 'lovely'}") for i in range(400)]
    model = learn_toxicity(table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert all(model.features(t)[0] > 0 for t in terms)


def test_repeated_passages_go_and_offsets_fit(spark):
    shared = "This long passage stands in several documents of the set. It has two sentences of many words."
    texts = [(1, f"First own words here. {shared}\nEnd."), (2, f"{shared} And other things follow here."), (3, None), (4, ""), (5, "End."), (None, shared)]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert rows[1].text == texts[0][1] and rows[1].removed == []
    assert rows[2].text == " And other things follow here."
    assert [texts[1][1][s.start : s.start + s.length] for s in rows[2].removed] == [shared]
    assert (rows[3].text, rows[4].text, rows[5].text, rows[None].text) == (None, "", "", shared)


def test_repeated_lines_go_however_short(spark):
    texts = [(1, "Home\nOwn words of one.\n* * *"), (2, "Own words of two.\nHOME!\n* * *\n\nhome"), (3, "At home. Own words of three.\nHome"), (4, "Home. Own words of four.")]
    rows = {r.doc_id: r for r in remove_repeats(table(spark, texts)).collect()}
    assert rows[1].text == texts[0][1]
    assert rows[2].text.split() == "Own words of two.".split()
    assert rows[3].text == "At home. Own words of three.\n"
    assert rows[4].text == texts[3][1]


def test_different_texts_under_one_id_are_different_documents(spark):
    shared = "This long line stands in two documents of the set."
    texts = [(1, f"{shared}\nOwn."), (2, f"Unique words that stand nowhere else, at the start of it.\n{shared}"), (2, f"{shared}\nMore of its own.")]
    left = {r.text for r in remove_repeats(table(spark, texts)).collect()}
    assert left == {texts[0][1], "Unique words that stand nowhere else, at the start of it.\n", "\nMore of its own."}


def test_text_of_its_own_between_repeated_passages_stays(spark):
    # Made-up order forms.
    form = "Thank you for your order in our shop. Price {} euros. Please keep this number for all of your questions."
    rows = {r.doc_id: r.text for r in remove_repeats(table(spark, [(1, form.format("ten")), (2, form.format("nine"))])).collect()}
    assert rows == {1: form.format("ten"), 2: " Price nine euros. "}


def test_preferences_share_the_common_turns(spark):
    # Made-up chat turns.
    turns = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (1, False, 0, "user", "hi"), (1, False, 1, "assistant", None),
             (2, True, 0, None, "alone"), (3, True, 0, "user", "same"), (3, False, 0, "user", "same"), (None, True, 0, "user", "x")]
    rows = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and set(rows) == {1, 2, 3}
    assert [tuple(s) for s in rows[1].chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [tuple(s) for s in rows[1].rejected][1] == ("<|im_end|>\n", True)
    assert (rows[2].prompt, len(rows[2].chosen), rows[2].rejected) == ("", 2, [])
    assert (rows[3].prompt_turns, rows[3].chosen, rows[3].rejected) == (1, [], [])
