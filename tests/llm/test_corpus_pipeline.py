"""The document pipeline stage by stage, and as a whole, on small made-up
documents with nulls, repeated rows and no rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from campaignkit.llm import byte_pair

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(30, 90))) + "." for _ in range(200)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"src{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)], COLUMNS)


def test_one_row_of_each_group_stays(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts[:20])] + [(0, texts[0])] * 3 + [(None, texts[1]), (None, texts[30]), (None, texts[30]), (5, texts[31]), (None, None), (7, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert Counter(r.text or "" for r in kept.collect()) == Counter([*texts[:20], texts[30], texts[31], ""])


def test_masked_texts_keep_their_columns(spark):
    # A made-up credential.
    masked = corpus_pipeline.mask_secrets(spark, documents(spark, [(1, "password=abc123def"), (2, None), (2, "the secret: everything")]), "").collect()
    assert [(r.text, r.n_chars) for r in masked] == [("password=[secret]", 17), (None, None), ("the secret: everything", 22)]


def test_mixing_measures_every_script_alike(spark):
    rows = [(i, "w " * 60 if i % 2 else "字" * 40, "en" if i % 2 else "de", "src1", 0) for i in range(400)]
    taken = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    sizes = Counter()
    for r in taken:
        sizes[r.lang] += len(r.text.encode())
    assert abs(sizes["en"] - sizes["de"]) <= 240


def test_whole_pipeline(spark, texts, tmp_path):
    bad = ["BUY!! NOW!! " * random.Random(i).randint(10, 40) + str(i) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts + bad)] + [(0, texts[0]), (None, None), (None, "")]
    folder = str(tmp_path)
    documents(spark, rows).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < len(texts)), 0) for i in range(0, 260, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    tokens = corpus_pipeline.run(spark, folder).collect()
    codec = byte_pair.BytePairCodec(byte_pair.load_vocabulary(spark).value)
    back = Counter(codec.decode(r.token_ids) for r in tokens)
    assert set(back) <= {*texts, ""} and len(back) > 150 and max(back.values()) <= 2
    assert all(np.frombuffer(r.token_ids, "<u4").size == r.n_tokens for r in tokens)


def test_empty_table_passes_every_stage(spark, tmp_path):
    documents(spark, [(1, "a")]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == 0 and "token_ids" in out.columns
