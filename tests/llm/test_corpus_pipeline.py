"""The corpus pipeline on a small corpus that the test builds."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tablefit.llm import mixing

LANGUAGES = {
    "en": "the house and with water from people which their would there about because little through garden".split(),
    "de": "das haus und mit wasser von menschen welche ihre würde dort über weil kleine durch garten".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    rows = []
    for i in range(400):
        lang = "de" if i % 3 == 0 else "en"
        words = rng.choices(LANGUAGES[lang], k=60)
        if i % 5 == 0:  # made-up insults stand for toxic language
            words[7:9] = ["zorgling", "blathface"]
        rows.append((i, " ".join(words), lang, "web" if i % 4 else None, 0, 1))
    copies = [(1000 + i, rows[1][1], "en", "web", 0, 1) for i in range(30)]
    odd = [(2000, None, None, None, None, None), (2001, "", "en", "rare", 0, 1), (2002, "12 34", "en", "web", 0, 1)]
    return rows + copies + odd + [(None, rows[2][1], "en", "web", 0, 1), rows[3]]


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 5 == 0)) for r in rows if r[0] is not None and r[0] < 400]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_toxic_unclear_and_repeated_documents_go(spark, scratch_dir, corpus):
    write(spark, scratch_dir, corpus)
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    # What should stay: clean documents in a language, one of each group of copies.
    want = {i for i in range(400) if i % 5}
    ids = [r.doc_id for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) <= want and len(ids) >= 0.95 * len(want)
    places = [(r.slot, r.place) for r in got]
    assert places == sorted(set(places))


def test_tokens_keep_the_place_in_the_mix(spark, scratch_dir, corpus):
    docs = spark.createDataFrame(corpus[:400], SCHEMA)
    placed = mixing.place_rows(docs, mixing.tempered_weights(docs)).collect()
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch_dir).repartition(5)  # files may come back in any order
    got = corpus_pipeline.tokenize(spark, mixed, scratch_dir).collect()
    assert [r.doc_id for r in got] == [r.doc_id for r in sorted(placed, key=lambda r: (r._slot, r._place))]


def test_stages_keep_the_columns_of_documents(spark, scratch_dir, corpus):
    write(spark, scratch_dir, corpus)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch_dir)
    assert mixed.count() == len(corpus)


def test_no_documents(spark, scratch_dir):
    write(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
