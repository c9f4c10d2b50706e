"""The corpus pipeline end to end on a small table folder."""

from __future__ import annotations

import random
import sys
from pathlib import Path

from .made_up import sentence

sys.path.insert(0, str(Path(__file__).parents[2]))


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(11)
    item = sentence(rng, 15)
    texts = [sentence(rng, 60, lang) for lang in ["aa", "oo"] * 60]
    clean = len(texts)
    texts += [texts[0], texts[1].replace(" ", "  "), None, "12 34", "", f"{sentence(rng, 40)} {item} {sentence(rng, 40)}"]
    texts += [sentence(rng, 40).replace(" ", "&&& ") for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "oo" if i < clean and i % 2 else "aa", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < clean), 0) for i in [*range(clean), *range(clean + 6, len(texts))]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {*range(clean), clean + 5}
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.dtypes == docs.dtypes
    assert item not in table.where(f"doc_id = {clean + 5}").first()["text"]
