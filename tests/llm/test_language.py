"""Language identification by compression on held-out texts, and on odd rows."""

from __future__ import annotations

import random

import pytest

from tablefit.llm import language

WORDS = {
    "en": "the house and with water from people which their would there about because little through".split(),
    "de": "das haus und mit wasser von menschen welche ihre würde dort über weil kleine durch".split(),
    "fr": "la maison et avec eau des gens qui leur serait ici sur parce petite à travers".split(),
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=40)), lang) for i in range(60) for lang in WORDS]
    rows += [(900, None, "en"), (901, "the house", None), (902, "12 34", "xx"), (903, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return language.fit_dictionaries(docs)


def test_new_texts(spark, dictionaries):
    assert sorted(dictionaries) == ["de", "en", "fr"]
    rng = random.Random(8)
    want = {i: list(WORDS)[i % 3] for i in range(90)}
    docs = [(i, " ".join(rng.choices(WORDS[lang], k=12))) for i, lang in want.items()]
    got = language.identify(spark.createDataFrame(docs, "doc_id long, text string"), dictionaries).collect()
    assert sum(r.lang_pred == want[r.doc_id] for r in got) >= 88
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark, dictionaries):
    long = " ".join(WORDS["de"]) * 30_000
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "12 -- 34 ½ ² ① Ⅷ", 0.5), (None, long, 0.5), (4, long, 0.5), (4, long, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = sorted(((r.doc_id, r.lang_pred, r.rejected) for r in language.identify(docs, dictionaries).collect()), key=str)
    assert got == [
        (1, "und", True), (2, "und", True), (3, "und", True), (4, "de", False), (4, "de", False), (None, "de", False),
    ]
    kept = language.keep_identified(docs, dictionaries)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 4, None]


def test_a_text_between_two_languages_is_rejected(dictionaries):
    twins = {"aa": dictionaries["en"], "bb": dictionaries["en"]}
    guess = language.LanguageGuesser(twins).guess("the house and with water")
    assert (guess.language, guess.margin, guess.score) == ("aa", 0, 0.5)


def test_nothing_to_learn_from_and_no_rows(spark, dictionaries):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit_dictionaries(none) == {}
    assert language.identify(none, dictionaries).collect() == []
    one = spark.createDataFrame([(1, "the house")], "doc_id long, text string")
    assert language.identify(one, {}).first().lang_pred == "und"
