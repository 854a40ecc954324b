"""Token files: packing round trips, and ids equal to the public library's."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablefit.llm import token_files


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**31, 2**32])
@pytest.mark.parametrize("n", [0, 1, 59, 1024, 1025, 5000])
def test_packed_ids_read_back(top, n):
    rng = np.random.default_rng(n)
    # Runs of zeros beside wide values, so that words of all widths meet.
    ids = np.where(rng.random(n) < 0.5, 0, rng.integers(0, top, n)).astype(np.uint32)
    words, offsets = token_files.pack_ids(ids)
    assert token_files.unpack_ids(words, offsets, n).tolist() == ids.tolist()


def test_ids_wider_than_a_word_holds_are_escaped():
    ids = np.array([0, 2**60, 2**64 - 1, 0, 2**60 - 1, 2**63] * 300, np.uint64)
    words, offsets = token_files.pack_ids(ids)
    assert token_files.unpack_ids(words, offsets, len(ids)).tolist() == ids.tolist()


def test_files_hold_the_library_ids_in_document_order(spark, scratch_dir):
    definition = token_files.read_definition()
    library = Tokenizer.from_str(definition)
    texts = {
        7: "Don't  stop,\nÀ la carte! ΣΑΣ", 3: None, 5: "", 1: "tab\there " * 3000, 9: "é   \U0001f600 <|endoftext|>",
        4: "\x00\x1f  \r\n", 11: "Straße İstanbul ǅ ﬁ 漢字 ไทย",
    }
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    path = f"{scratch_dir}/files"
    token_files.write_token_files(docs, path, definition, segment_ids=1000)
    found = token_files.read_token_files(spark, path).join(token_files.segment_starts(spark, path), ["part", "segment"])
    got = sorted((r.doc_id, r.before + r.offset, r.n_tokens, zlib.crc32(r.ids)) for r in found.collect())
    want, start = [], 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_repeats_missing_ids_and_no_rows(spark, scratch_dir):
    definition = token_files.read_definition()
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch_dir}/odd", definition)
    got = token_files.read_token_files(spark, f"{scratch_dir}/odd").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None"]
    token_files.write_token_files(docs.limit(0), f"{scratch_dir}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").collect() == []
