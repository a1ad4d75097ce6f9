"""Encoding, decoding and aligning tokens against the tokenizer libraries, on texts that the tests make up."""

import collections
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm.alignment import align_tokens, token_alignment
from tidewater.llm.pieces import PieceEncoder, decode, decode_pieces, encode_pieces, piece_model

SCHEMA = "doc_id long, text string, ids string, kept_0 long, piece_ids string"


def _table(spark, texts):
    return spark.createDataFrame([(i, t, "x", i, "y") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = ["colour", "of", "ofofof", "strangely", "été", "Straße", "москва", "東京都", "12345", "();\r\n\t}", "<s>", "<0x0A>", "x" * 70, "😀"]
    out = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "", " "]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    return [*out, None, "", " ", " " * 99, "a▁b", "\0", "one\r\ntwo", "<|endoftext|>", "\U0010ffff", "same", "same",
            "word " * 30_000, "nospaces" * 20_000, "é" * 5000]


def test_ids_are_those_of_the_library(library):
    rng = random.Random(7)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))).replace("▁", rng.choice([" ", "▁", ""])) for _ in range(4000)]
    texts += ["".join(rng.choices("of aein▁ st\nrcolPrm;\r)  ", k=rng.randint(1, 60))) for _ in range(2000)]
    ids = PieceEncoder(piece_model()).encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(8)
    ids = [[rng.randrange(top) for _ in range(rng.randint(0, 7))] for top in (259, 32000) for _ in range(2000)]
    got = decode(piece_model(), np.array([x for own in ids for x in own]), np.array([len(own) for own in ids]))
    assert got == library.decode(ids)


def test_tables_are_encoded_and_decoded(spark, library, texts):
    rows = decode_pieces(encode_pieces(_table(spark, texts))).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + 1 and set(rows[0].asDict()) == {"doc_id", "text", "ids", "kept_0", "piece_ids"}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (got[i]["piece_ids"], got[i]["text"], got[i]["ids"], got[i]["kept_0"]) == (ids, library.decode(ids), "x", i)
    both = {r["doc_id"]: r["back"] for r in encode_pieces(_table(spark, texts), decoded="back").collect()}
    assert both == {i: r["text"] for i, r in got.items()}
    assert encode_pieces(_table(spark, []).limit(0)).count() == 0


def _aligned(text, tokenizer, library):
    """Groups of a text by walking through the bytes of both token lists."""
    if not text:
        return []
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in letters]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(others)}
    a_ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
    a = [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in a_ids]
    b_ids = library.encode(text)
    b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, library.id_to_piece(b_ids))]
    if not b"".join(a) == b"".join(b) == (" " + text).encode():
        return []
    out, i, j = [], 0, 0
    while i < len(a):
        first, second, x, y = i, j, len(a[i]), len(b[j])
        while x != y:
            if x < y:
                i += 1
                x += len(a[i])
            else:
                j += 1
                y += len(b[j])
        i, j = i + 1, j + 1
        out.append((a_ids[first:i], b_ids[second:j]))
    return out


def test_alignment_is_that_of_a_walk_through_the_bytes(spark, library, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = {i: _aligned(t, tokenizer, library) for i, t in enumerate([*texts, "no id"])}
    want[None] = want.pop(len(texts))
    count = collections.Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    best = collections.defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for r in align_tokens(_table(spark, texts)).collect():
        groups = want[r["doc_id"]]
        assert (r["a_ids"], r["b_ids"]) == ([i for a, _ in groups for i in a], [i for _, b in groups for i in b])
        assert (r["a_sizes"], r["b_sizes"]) == ([len(a) for a, _ in groups], [len(b) for _, b in groups])
    rows = token_alignment(_table(spark, texts)).collect()
    assert len(rows) == len(want)
    for r in rows:
        groups = want[r["doc_id"]]
        links = [(count[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups))
        assert (r["n_best"], r["count_sum"]) == (sum(n == top for n, top in links), sum(n for n, _ in links))
        assert r["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert not want[texts.index("a▁b")] and want[texts.index("one\r\ntwo")]


def test_alignment_of_an_empty_table(spark):
    empty = _table(spark, []).limit(0)
    assert align_tokens(empty).count() == token_alignment(empty).count() == 0
