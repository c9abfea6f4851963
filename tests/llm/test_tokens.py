"""Byte-level BPE and packing, compared with the tiktoken library."""

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from cohortlab.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, BytePairEncoder, read_ranks
from cohortlab.llm.chunks import ChunkEncoder
from cohortlab.llm.packing import packed_documents

PIECES = [" ", "a", "e", "t", "th", "ing", "!", "\n", "\t", "  ", "é", "ß", "1", "99", "'s", " ", "　", "字",
          "00000", "Ab", "\x00", "\u0085", "😀"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    with open(rank_file, "rb") as f:
        return read_ranks(f.read())


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_of_random_texts(ranks, expected):
    encoder, rng = ChunkEncoder(BytePairEncoder(ranks).encode_chunks), random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(1500)] + ["a" * 3000, "ab " * 5000]
    flat, rows = encoder(pa.array(texts))
    for text, a, b in zip(texts, rows[:-1], rows[1:], strict=True):
        assert flat[a:b].tolist() == expected(text)


def test_round_trip(spark, rank_file):
    codec = BytePairCodec(spark, rank_file)
    docs = spark.createDataFrame([("née  Smith's 字\n",), ("",), (None,), ("x",), ("x",)], "text string")
    out = docs.select("text", codec.encode("text").alias("ids")).select("text", codec.decode("ids").alias("back"))
    assert [bytes(r.back).decode() for r in out.collect()] == ["née  Smith's 字\n", "", "", "x", "x"]
    assert docs.limit(0).select(codec.encode("text")).count() == 0


def test_packing_holds_each_token_once(spark, rank_file, expected):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 900))) for _ in range(300)] + [None, "", "same", "same"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int")
    pieces = packed_documents(docs, rank_file, window=64).toPandas()
    pieces["ids"] = [np.frombuffer(i, "<u4").tolist() for i in pieces.ids]
    parts = {}
    for p in pieces.sort_values(["doc_id", "start"]).itertuples():
        parts.setdefault(p.doc_id, Counter())[(p.start, tuple(p.ids))] += 1
    for i, text in enumerate(texts):
        ids = [*expected(text or ""), 0]
        tokens = Counter(start + k for (start, part), n in parts[i].items() for k in range(len(part)) for _ in range(n))
        assert tokens == Counter({k: 2 if i == 7 else 1 for k in range(len(ids))})
        assert all(list(part) == ids[start:start + len(part)] for start, part in parts[i])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = sequence["length"].to_numpy()
        assert (sequence.offset.to_numpy() == np.cumsum(lengths) - lengths).all()
        total = int(lengths.sum())
        assert total == 64 or total & (total - 1) == 0
    assert packed_documents(docs.limit(0), rank_file).count() == 0


def test_ids_of_texts_built_to_clash(ranks, expected):
    """Made-up texts that any polynomial hash modulo a power of two takes for equal."""
    encoder = ChunkEncoder(BytePairEncoder(ranks).encode_chunks)
    for letters in ("ab", "ba"):
        text = "".join(letters[i.bit_count() % 2] for i in range(4096))
        assert encoder(pa.array([text]))[0].tolist() == expected(text)


def test_long_unbroken_text_takes_linear_time(ranks, expected):
    encoder, text = BytePairEncoder(ranks), "".join(random.Random(8).choices("abcdefgh", k=400_000))
    started = time.monotonic()
    encoder.encode_piece(text.encode())
    assert time.monotonic() - started < 15
    assert encoder.encode_piece(text[:20_000].encode()) == expected(text[:20_000])
