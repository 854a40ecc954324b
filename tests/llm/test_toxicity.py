"""The toxicity classifier on held-out texts, and on odd rows."""

from __future__ import annotations

import random
import zlib

import pytest

from tablefit.llm import toxicity

CLEAN = "the river garden train paper window music teacher bread morning winter letter".split()
RUDE = ["zorgling", "blathface", "you grumph"]  # made-up insults: the model knows only what it is shown


def text(rng: random.Random, toxic: bool) -> str:
    words = rng.choices(CLEAN, k=25)
    if toxic:
        words[rng.randrange(25)] = rng.choice(RUDE)
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 4 == 0), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    # Odd labels among the right ones: unknown values, none, no document, a repeated row.
    odd = [(1, None), (None, 1), (2, 7), (99999, 1), (0, 1)]
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i not in (1, 2)] + odd, "doc_id long, toxic int")
    return rows, docs, labels


@pytest.fixture(scope="module")
def model(tables):
    return toxicity.fit(tables[1], tables[2])


def test_held_out_texts(tables, model):
    rows, docs, _ = tables
    got = {r.doc_id: r.predicted for r in toxicity.score_texts(docs, model).collect()}
    held_out = [(i, t) for i, _, t in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(held_out) > 100
    assert sum(got[i] == int(t) for i, t in held_out) >= 0.98 * len(held_out)


def test_rare_insults_count_among_many_clean_documents(spark):
    rng = random.Random(5)
    insults = [f"{a}{b}" for a in ("zorg", "blath", "grum", "snib", "quor") for b in ("lingus", "facewit", "pherox", "nardle")]
    rows = []
    for i in range(3000):
        words = rng.choices(CLEAN, k=25)
        if i % 15 == 0:  # made-up insults, one of twenty in each of few toxic documents
            words[rng.randrange(25)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 15 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.score_texts(docs, fitted).collect()}
    held_out = [(i, t) for i, _, t in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(got[i] for i, t in held_out if t) >= 0.9 * sum(t for _, t in held_out)
    assert sum(got[i] for i, t in held_out if not t) <= 0.01 * len(held_out)


def test_odd_rows_are_scored_and_kept_whole(spark, model):
    long = "the river garden " * 400_000
    rows = [(1, None, 9), (1, None, 9), (2, "", 9), (None, "you grumph zorgling blathface", 9), (3, long + "zorgling", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    scored = toxicity.score_texts(docs, model).collect()
    assert sorted(str(r.doc_id) for r in scored) == ["1", "1", "2", "3", "None"]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    assert len({r.score for r in scored if r.doc_id in (1, 2)}) == 1
    # The made-up insult at the very end of the long text counts too.
    plain = toxicity.score_texts(spark.createDataFrame([(3, long)], "doc_id long, text string"), model).first()
    assert next(r.score for r in scored if r.doc_id == 3) > plain.score
    kept = toxicity.keep_clean(docs, model)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "score").collect(), key=str)[:3] == [(1, 9), (1, 9), (2, 9)]
    assert kept.where("doc_id is null").count() == 0


def test_no_rows_and_one_class(spark, tables, model):
    _, docs, labels = tables
    assert toxicity.score_texts(docs.limit(0), model).collect() == []
    untaught = toxicity.fit(docs, labels.limit(0))
    assert all(r.score == pytest.approx(0.5) for r in toxicity.score_texts(docs.limit(5), untaught).collect())
    only_clean = toxicity.fit(docs, labels.where("toxic = 0"))
    assert all(r.score < 0.1 for r in toxicity.score_texts(docs.limit(5), only_clean).collect())
    alike = spark.range(40).selectExpr("id as doc_id", "'the river' as text", "int(id % 2) as toxic")
    undecided = toxicity.fit(alike.drop("toxic"), alike.select("doc_id", "toxic"))
    assert all(0.3 < r.score < 0.7 for r in toxicity.score_texts(alike, undecided).collect())
