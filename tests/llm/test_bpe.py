"""Byte-level BPE against an established encoder.  All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest

from riskloom.llm.bpe import PATTERN, Encoder, Transducer, decode_stream, decode_texts, encode_texts, read_ranks
from riskloom.llm.jobs import encoded_documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer files")
PARTS = ["a", "A", " ", "\n", "é", "0", "12", "'s", "re", "-", "=", "  ", "\t", "日本", "🙂", "\xa0", "\x1c", "ing", "the", "\r\n", "İ"]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as file:
        return read_ranks(file.read())


@pytest.fixture(scope="module")
def other(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_merging(ranks):
    """Small alphabets make many merges compete; a machine that restarts all the time gives the same."""
    def merged(piece):
        parts = [piece[i: i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]
    rng, machines = random.Random(2), [Transducer(ranks), Transducer(ranks, limit=50)]
    for _ in range(4000):
        piece = bytes(rng.choices(rng.choice([b"ab", b"-=", b"  -", b"thein ", bytes(range(256))]), k=rng.randrange(1, 40)))
        assert merged(piece) == machines[0].encode(piece) == machines[1].encode(piece)


def test_encoder_equals_established_one(ranks, other):
    rng, encoder = random.Random(3), Encoder(ranks)
    for i in range(15_000):
        text = "".join(rng.choices(PARTS[i % 12:], k=rng.randrange(25)))
        assert encoder.encode(text).tolist() == other.encode_ordinary(text), text


def test_stream_keeps_characters_whole(ranks):
    text = "Zoë 日本 🙂 é"
    ids = Encoder(ranks).encode(text)
    tokens = {i: t for t, i in ranks.items()}
    assert "".join(decode_stream((ids[i: i + 1] for i in range(len(ids))), tokens)) == text
    assert "".join(decode_stream([np.array([ranks[b"\xe6"]])], tokens)) == "�"


def test_round_trip_of_a_table(spark, other, tmp_path):
    texts = ["The bank's 12 loans.\n\n  Really?", None, "", "naïve " * 40_000, "x" * 30_000, "The bank's 12 loans.\n\n  Really?"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = {i: (len(ids), digest(" ".join(map(str, ids))), digest(t or ""))
                for i, t in enumerate(texts) for ids in [other.encode_ordinary(t or "")]}
    assert {r[0]: tuple(r)[1:] for r in encoded_documents(spark, str(tmp_path)).collect()} == expected
    assert encode_texts(docs.where("false"), RANKS).count() == 0
    rows = spark.createDataFrame([(None, "x"), ([], "y")], "ids array<int>, text string")
    assert [r["text"] for r in decode_texts(rows, RANKS).collect()] == ["", ""]
