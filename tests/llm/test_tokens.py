"""Token ids, token files and packing, against the tokenizers library itself."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from document_tables import documents
from tickerlens.llm import packing, token_files
from tickerlens.llm.buffers import flat_utf8
from tickerlens.llm.staging import fresh_folder
from tickerlens.llm.tokens import TextEncoder, default_tokenizer

# Invented texts: white space of all kinds, several scripts, and the string of a special token.
ODD = [
    "", None, " a  b \n c", "x y 　 z é é", "it's 's  <|endoftext|> ok", "   ", "日本 語 ok", "a\u0085 b", " ", "é 'll we'll",
    "1 2 3.4 -5 - 6", "a,", "é. Ã, ×, ÷.", "x\ny\n\nz \n", "word " * 3000, "long" * 2000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def expected(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts(tokenizer):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab é\n\t.,'s日1 ", k=60)) for _ in range(500)]
    texts += ["a<|endoftext|>b", *("".join(rng.choices(["<|endoftext|>", *"ab é\n.,<|"], k=30)) for _ in range(500))]
    with open(default_tokenizer(), encoding="utf-8") as f:
        ids, offsets = TextEncoder(f.read()).encode(*flat_utf8(pa.array(texts)))
    for text, a, b in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[a:b].tolist() == expected(tokenizer, text, 0)[:-1], text


def test_control_bytes_round_trip():
    rng = np.random.default_rng(2)
    ranks = (rng.integers(0, 1 << 32, 1000) >> rng.integers(0, 32, 1000)).astype(np.uint32)
    offsets = np.array([0, 0, 3, 500, 999, 1000])
    (control, groups), (data, ends) = token_files.encode_ranks(ranks, offsets)
    assert ends[-1] == len(data)
    assert (token_files.decode_ranks(control, groups, data, np.diff(offsets)) == ranks).all()


def test_token_files_give_back_every_id_in_order(spark, documents, tokenizer):
    path = fresh_folder(spark, "test-files")
    token_files.write_token_files(documents(ODD).repartition(3), path, default_tokenizer(), 2)
    found = {r["doc_id"]: r for r in token_files.token_digests(spark, path).collect()}
    start = 0
    for i, text in enumerate(ODD):
        ids = expected(tokenizer, text, 2)
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    ranks = [r["rank"] for r in spark.read.parquet(f"{path}/ranks").collect()]
    assert sorted(ranks) == list(range(len(ranks)))


def test_token_files_of_an_empty_table(spark, documents):
    path = fresh_folder(spark, "test-files")
    token_files.write_token_files(documents(["a"]).limit(0), path, default_tokenizer(), 2)
    assert token_files.token_digests(spark, path).count() == 0


def test_packing_places_every_piece_once_without_gaps(documents, tokenizer):
    texts = [*ODD, *(f"w{i % 7} " * (i % 90) for i in range(300))]
    rows = packing.pack_documents(documents(texts), capacity=64).collect()
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = expected(tokenizer, text, 0), 0
        for r in sorted(by_document[i], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == crc(ids[at : at + r["length"]])
            assert r["piece"] == 0 or r["length"] == 64
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_is_close_to_the_bound():
    counts = np.zeros(257, np.int64)
    np.add.at(counts, np.random.default_rng(3).integers(1, 257, 20_000), 1)
    plan = packing.plan_packing(counts)
    placed = np.zeros_like(counts)
    for configuration, copies in plan:
        assert sum(configuration) <= 256
        np.add.at(placed, list(configuration), copies)
    assert (placed == counts).all()
    assert sum(copies for _, copies in plan) <= 1.02 * (counts * np.arange(257)).sum() / 256


def test_packing_an_empty_table(documents):
    assert packing.pack_documents(documents(["a"]).limit(0)).count() == 0
