"""Byte-level BPE against the public library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tablefit.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_on_random_marks_and_blanks(rank_file, library):
    coder = byte_bpe.coder(rank_file)
    rng = random.Random(1)
    alphabet = list("''strevlmd  \n1é!.x²") + ["\0", "　", "\x1f", "́", "\U0001f600"]
    for _ in range(5000):
        text = "".join(rng.choices(alphabet, k=rng.randint(1, 14)))
        ids, ends = coder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert coder.decode(ids, ends) == text.encode()


def test_very_long_text_is_cut_without_changing_ids(rank_file, library):
    text = "It's  a  long\n\ntext,   they'll say. " * 60_000
    assert len(list(byte_bpe.segments(text))) > 1
    assert byte_bpe.coder(rank_file).encode(text)[0].tolist() == library.encode_ordinary(text)


def test_rows_with_nulls_repeats_and_extra_columns(spark, rank_file, library):
    rows = [(1, "Don't stop", "x"), (2, None, "y"), (3, "", "z"), (1, "Don't stop", "x"), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = byte_bpe.encode(docs, rank_file)
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in coded.collect()]
    assert sorted(got, key=str) == sorted(((i, library.encode_ordinary(t or "")) for i, t, _ in rows), key=str)
    back = [(r.doc_id, bytes(r.decoded).decode()) for r in byte_bpe.decode(coded, rank_file).collect()]
    assert sorted(back, key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    digests = byte_bpe.round_trip(docs, rank_file).where("doc_id = 2").first()
    assert digests.n_tokens == 0 and digests.ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_rows(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.round_trip(docs, rank_file).collect() == []
