"""Token files: Elias-Fano round trips, and documents read back as they were written."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from epistrata.llm.token_files import EliasFano, TokenFile, read_token_files, token_file_bytes, write_token_files

from .made_up import odd_texts


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [3, 3, 900, 10**12], list(range(1000)),
                                    np.cumsum(np.random.default_rng(1).integers(0, 5000, 2000)).tolist()])
def test_elias_fano_round_trip(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, dtype=np.uint64)).to_bytes())
    assert coded.decode().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values
    with pytest.raises(IndexError):
        coded.select(len(values))


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(2).integers(1, 1000, 10_000))
    assert len(EliasFano.encode(values).to_bytes()) * 8 / len(values) < 2 + np.log2(values[-1] / len(values)) + 1


def test_one_document_is_read_through_the_index():
    documents = [np.arange(n, dtype="<u4") + n for n in (3, 0, 700, 1)]
    found = TokenFile(token_file_bytes([None, -5, 0, 9], [d.tobytes() for d in documents], 2))
    assert found.doc_ids == [None, -5, 0, 9]
    assert [found.tokens(i).tolist() for i in range(4)] == [d.tolist() for d in documents]


def test_write_and_read_back(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(10 - i, t, "clash") for i, t in enumerate(odd_texts())] + [(None, "no id", "clash"), (10, "again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    write_token_files(docs, f"file://{tmp_path}/out", path, file_tokens=1000)
    found = read_token_files(spark, f"file://{tmp_path}/out").orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    at = 0
    for r, (doc, text, _) in zip(found, ordered, strict=True):
        n = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc, at, n)
        at += n
    write_token_files(docs.limit(0), f"file://{tmp_path}/none", path)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0
