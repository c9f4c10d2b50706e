"""Packing: every token in exactly one piece, sequences within all limits and without padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from epistrata.llm.packing import Limits, Packer, pack_documents
from epistrata.llm.word_encoder import WordEncoder, read_tokenizer

from .made_up import odd_texts, sentence


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_encoder_equals_the_tokenizer(tokenizer_path):
    texts = [t for t in odd_texts() if t] + ["It's O'Neil's 2nd try...", "a.,b ,. c", "x<|endoftext|>y", "<|ENDOFTEXT|>",
                                             "T̈est ΣΑΣ İx", "foo&&& ''s 've", "éa", "zero​width  nbsp",
                                             *(f"one{c}two {c} three" for c in "\x1c\x1d\x1e\x1f")]
    encoder, plain = WordEncoder(read_tokenizer(tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    for _ in range(2):                                          # the second time, words are remembered
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


@pytest.mark.parametrize("limits", [Limits(64, 64, 64), Limits(64, 3, 64), Limits(64, 64, 20), Limits(64, 2, 7)])
def test_packer_keeps_every_limit_and_every_token(limits):
    rng = random.Random(3)
    examples = [(n, min(n, rng.randint(0, 40))) for n in (rng.randint(1, 150) for _ in range(300))]
    packer, pieces = Packer(limits, pool=16), []
    for key, (tokens, prompt) in enumerate(examples):
        pieces += packer.add(key, tokens, prompt)
    pieces += packer.finish()
    covered = {key: [] for key in range(len(examples))}
    sequences: dict[int, list] = {}
    for key, start, length, sequence, offset, loss, _ in pieces:
        covered[key].append((start, start + length))
        sequences.setdefault(sequence, []).append((offset, length, loss))
        assert loss == max(0, start + length - max(start, examples[key][1]))
    for key, (tokens, _) in enumerate(examples):
        at = 0
        for start, stop in sorted(covered[key]):
            assert start == at < stop
            at = stop
        assert at == tokens
    for own in sequences.values():
        at = 0
        for offset, length, _ in sorted(own):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(own) <= limits.segments and sum(x[2] for x in own) <= limits.loss_tokens
    if limits == Limits(64, 64, 64):
        assert all((n := sum(x[1] for x in own)) & (n - 1) == 0 for own in sequences.values())


def test_pack_documents_on_odd_rows(spark, tokenizer_path):
    texts = odd_texts() + ["same", "same"]
    rows = [(i if i != 4 else None, t, "clash") for i, t in enumerate(texts)] + [(7, "same", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    plain = Tokenizer.from_file(tokenizer_path)
    found = pack_documents(docs, tokenizer_path).collect()
    assert sum(r["length"] for r in found) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1
                                                  for _, t, _ in rows)
    empty = [r for r in found if r["doc_id"] == 0]
    assert [(r["length"], r["doc_tokens"], r["ids_crc32"]) for r in empty] == [(1, 1, zlib.crc32(b"\1\0\0\0"))]
    assert pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_prompts_bear_no_loss(spark, tokenizer_path):
    # Invented instruction data.
    docs = spark.createDataFrame([(1, "say yes", "yes"), (2, None, "no"), (3, "only a prompt", None)],
                                 "doc_id long, prompt string, text string")
    found = {r["doc_id"]: (r["length"], r["loss_tokens"]) for r in
             pack_documents(docs, tokenizer_path, prompt_col="prompt").groupBy("doc_id").sum("length", "loss_tokens")
             .toDF("doc_id", "length", "loss_tokens").collect()}
    assert found == {1: (4, 2), 2: (2, 2), 3: (4, 1)}


def test_pack_nothing_but_ends_and_sentences(spark, tokenizer_path):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, sentence(rng, rng.randint(0, 900))) for i in range(60)], "doc_id long, text string")
    totals = pack_documents(docs, tokenizer_path).groupBy("sequence_id").sum("length").collect()
    assert all(n <= 2048 and n & (n - 1) == 0 for _, n in totals)
