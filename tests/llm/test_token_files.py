"""Compressed token files against the tokenizer itself, and codes against a plain Huffman tree."""

from __future__ import annotations

import heapq
import os
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from bedcast.llm.token_files import BLOCK_IDS, Codebook, TextEncoder, code_lengths, read_tokens, write_tokens

# Made-up texts: white space of all kinds, capitals, marks that combine, names of special tokens, no spaces at all.
TEXTS = ["Hello  world\n\thello", "", None, "café café ́x", "a b　c d\x1ce", "it's 12,500 km!",
         "<|endoftext|> and x<|startoftext|>y", "日本語の文章" * 50, "word " * 30_000, "ΣΑΣ İI nul\0 \0 \n"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_have_the_ids_of_the_tokenizer(name):
    encode, plain = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    assert encode.by_word == name.startswith("word")
    texts = [text or "" for text in TEXTS]
    for _ in range(2):
        assert [ids.tolist() for ids in encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_give_back_every_document_in_order(spark, tmp_path):
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = [(100 - i, text, 5) for i, text in enumerate(TEXTS)] + [(None, "no id", 6), (95, TEXTS[5], 7)]
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(4),
                 tokenizer_path("word_bpe_49k.json"), path)
    at, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert sorted(((*r[:3], bytes(r[3])) for r in read_tokens(spark, path).collect()), key=lambda r: r[1]) == want


def test_no_documents(spark, tmp_path):
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path("word_bpe_49k.json"), path)
    assert read_tokens(spark, path).count() == 0


def test_codes_are_as_short_as_possible():
    rng = np.random.default_rng(4)
    counts = (rng.pareto(0.5, 300) * 10 + 1).astype(np.int64)
    heap, size = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        size += both
        heapq.heappush(heap, both)
    assert (code_lengths(counts, 60) * counts).sum() == size
    for longest in (9, 12):
        lengths = code_lengths(counts, longest)
        assert lengths.max() <= longest and (0.5 ** lengths).sum() == 1
        assert (lengths * counts).sum() >= size
    assert code_lengths(np.array([5]), 18).tolist() == [1]


def test_long_documents_decode_from_all_checkpoints():
    rng = np.random.default_rng(5)
    for n in (1, 1023, 1024, 1025, BLOCK_IDS + 70_001):
        ids = np.minimum(rng.geometric(0.01, n), 3000)
        seen, counts = np.unique(ids, return_counts=True)
        book = Codebook(seen, code_lengths(counts, 18))
        assert (book.decode(*book.encode(ids), n) == ids).all()
