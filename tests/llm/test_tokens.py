"""Token ids against the tokenizer libraries, and packings against their rules."""

from __future__ import annotations

import json
import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clinicohort.llm import packing
from clinicohort.llm.byte_tokens import ByteTokens
from clinicohort.llm.common import tokenizer_file
from clinicohort.llm.pieces import PieceCodec, decoded, encoded, round_trip

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = [
    "", " ", "  ", "  a  b ", "a\tb\r\n\nc", "ａｂ é é ﬁ", "x▁y", "▁▁ x ▁", "\x00a", "😀 a  ", "<s> </s> <unk> <0x41> <|endoftext|>",
    "a\u00a0b\u3000c", "a" * 3000, " " * 100 + "x", "日本語 テスト ﷽ 𝄞", "it's 12 3a !! thing,end.", "The and attion to thanedble the, anea.",
]


def mixtures(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice("ab  \n▁é日𝄞1'sing thestion.,") for _ in range(rng.randint(0, 60))) for _ in range(count)]


def test_pieces_match_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    codec, library = PieceCodec(path), SentencePieceProcessor(model_file=path)
    for text in ODD + mixtures(2000):
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)
    for ids in ([3, 4, 200], [242, 192], [1, 264, 2], [28705], [259, 13]):
        assert codec.decode(ids) == library.decode(ids)
    df = spark.createDataFrame([(t,) for t in [*ODD[:8], None]], "text string").coalesce(2)
    df = df.withColumn("ids", encoded(df["text"], path))
    rows = df.withColumn("back", decoded(df["ids"], path)).collect()
    assert [list(r["ids"]) for r in rows] == [library.encode(r["text"] or "") for r in rows]
    assert [r["back"] for r in rows] == [library.decode(list(r["ids"])) for r in rows]


def test_digests_of_long_texts_without_spaces_match_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = [
        "今天的天气很好，我们去公园散步。" * 400,
        "これはテストです。カタカナ、ひらがな、漢字。" * 300,
        json.dumps({f"key_{i}": [i, {"ü": i / 7}] for i in range(2000)}, separators=(",", ":"), ensure_ascii=False),
        "/".join(f"https://example.com/{i}?a=b&c=%20{i}" for i in range(1500)),
        "".join(rng.choices("abcdeést", k=30_000)),
        "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(5000)),
        "a1" * 20_000,
        *ODD,
        *mixtures(500),
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(4)
    rows = df.select("text", round_trip(F.col("text"), path).alias("r")).select("text", "r.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(r["text"] or "")
        digests = [sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]


def test_byte_tokens_match_the_library():
    ours, library = ByteTokens(tokenizer_file("byte_bpe_50k.tiktoken")), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    marked = ["<|endoftext|>", "end.<|endoftext|><|endoftext|>  Next", " \n <|endoftext|> a", "<|endoftext|", "<|ENDOFTEXT|>"]
    assert np.frombuffer(ours.ids(marked[0]), "<u4").tolist() == [50256]
    for text in ODD + marked + mixtures(2000):
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_only_the_first_piece_is_short():
    ids = np.arange(2500, dtype="<u4").tobytes()
    found = packing.cut(ids)
    assert [p[:3] for p in found] == [(0, 0, 452), (1, 452, 1024), (2, 1476, 1024)]
    assert found[1][3] == zlib.crc32(ids[4 * 452 : 4 * 1476])
    assert [p[:3] for p in packing.cut(ids[: 4 * 2048])] == [(0, 0, 1024), (1, 1024, 1024)]
    assert [p[:3] for p in packing.cut(ids[:4])] == [(0, 0, 1)]


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 101, 500)
    a, b = (packing.best_fit(sizes, order, 100) for order in (np.argsort(-sizes), rng.permutation(500)))
    for parents in ((a, b), (b, a)):
        child = packing.crossover(sizes, *parents, 100, rng)
        assert (child >= 0).all() and np.bincount(child, weights=sizes).max() <= 100
    best = packing.evolve(sizes, [], 1, 100, 5)
    assert packing.fitness(sizes, best, 100) >= packing.fitness(sizes, b, 100)


def test_packed_documents_fill_sequences_without_gaps(spark):
    rng = random.Random(2)
    texts = [None, "", "word " * 3000, *(" ".join(rng.choices(["one", "two,", "three"], k=rng.randint(1, 900))) for _ in range(150))]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, "again", "x")] * 2, "doc_id long, text string, offset string")
    cut = packing.pieces(df, tokenizer_file("byte_bpe_50k.tiktoken"), 2)
    rows = packing.pack(cut, shard_size=80).collect()
    assert len(rows) == cut.count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 1024 + 3
    assert packing.pack(cut.limit(0)).count() == 0


def test_packing_searches_beyond_its_first_generations(spark):
    # Made-up lengths, mostly two to a sequence, for which best fit alone leaves gaps.
    lengths = np.clip(np.random.default_rng(0).normal(420, 120, 12_000).astype(int), 200, 1024)
    rows = spark.createDataFrame([(int(n),) for n in lengths], "length int").coalesce(1)
    used = lambda packed: packed.select("sequence_id").distinct().count()
    assert used(packing.pack(rows)) < used(packing.pack(rows, generations=2))
