"""Token alignment against a plain version on the public libraries' own ids."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablefit.llm import alignment

TEXTS = {
    1: "The straightforwardness of tokenizers", 2: None, 3: "", 4: "Ünïcödé 漢字 \U0001f600 don't", 5: "a  b\tc\n\n d ",
    6: "<|endoftext|> <s> </s> <0x41>", 12: "▁x", 7: " leading", 8: "x", 9: "counterrevolutionaries " * 3000, 10: "x", 11: "\x00\x1f",
}


def byte_ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


@pytest.fixture(scope="module")
def plain():
    """Per text: ids and bytes of each token under both, or nothing where the bytes are changed."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: i for i, c in enumerate(_letters())}

    def tokens(text):
        if not text:
            return [], [], [], []
        ids = first.encode(" " + text, add_special_tokens=False).ids
        a = [bytes(letters[c] for c in first.id_to_token(i)) for i in ids]
        pieces = second.encode(text)
        b = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
            else second.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        whole = (" " + text).encode()
        return (ids, a, pieces, b) if b"".join(a) == whole == b"".join(b) else ([], [], [], [])

    return tokens


def _letters():
    """The character that stands for each byte."""
    spare = iter(range(256, 512))
    for b in range(256):
        visible = b >= 33 and b != 127 and not 128 <= b <= 160 and b != 173
        yield chr(b if visible else next(spare))


def expected(tokens):
    rows, counts, links = {}, Counter(), {}
    for key, (a_ids, a, b_ids, b) in tokens.items():
        ends_a, ends_b = byte_ends(a), byte_ends(b)
        pairs = _pairs(a_ids, ends_a, b_ids, ends_b)
        links[key] = pairs
        counts.update(pairs)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a_ids[i:k])) + "|" + ",".join(map(str, b_ids[j:m])))
            i, j = k, m
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows[key] = [len(a), len(b), len(groups), len(pairs), digest]
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for key, pairs in links.items():
        rows[key] += [sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs)]
    return rows


def _pairs(a_ids, ends_a, b_ids, ends_b):
    """All overlaps, walking along both lists."""
    i = j = 0
    found = []
    while i < len(a_ids) and j < len(b_ids):
        found.append((a_ids[i], b_ids[j]))
        x, y = ends_a[i], ends_b[j]
        i, j = i + (x <= y), j + (y <= x)
    return found


def test_equals_the_plain_version(spark, plain):
    docs = spark.createDataFrame([(i, t, 0, b"") for i, t in TEXTS.items()], "doc_id long, text string, n_a int, links binary")
    want = expected({i: plain(t) for i, t in TEXTS.items()})
    for parts in (1, 4):
        found = alignment.align(docs.repartition(parts), *alignment.read_vocabularies()).collect()
        got = {r.doc_id: [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum] for r in found}
        assert got == want
    assert want[9][0] > 3000 and want[6][0] > 0 and want[12][0] == 0


def test_real_texts(spark, plain, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = alignment.align(docs, *alignment.read_vocabularies()).collect()
    got = {r.doc_id: [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum] for r in found}
    assert got == expected({r.doc_id: plain(r.text) for r in docs.collect()})


@pytest.mark.parametrize("steps", [1, 3, 512])
def test_merge_is_the_same_in_pieces_of_any_size(steps):
    rng = np.random.default_rng(steps)
    for _ in range(50):
        n = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(n - 1) < rng.random()) + 1, n) for _ in range(2))
        at_a, at_b, closes = alignment.overlaps(a, b, steps)
        want = _pairs(range(len(a)), a, range(len(b)), b)
        assert list(zip(at_a.tolist(), at_b.tolist())) == want
        assert closes.sum() == len(set(a.tolist()) & set(b.tolist()))


def test_repeats_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    vocabularies = alignment.read_vocabularies()
    found = alignment.align(docs, *vocabularies).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"] and {r.count_sum for r in found} == {6}
    assert alignment.align(docs.limit(0), *vocabularies).collect() == []
