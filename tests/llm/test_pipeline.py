"""The corpus pipeline over a small table, over an empty one and over made-up texts with known faults."""

import os
import random

import corpus_pipeline
from innledger.session import ensure_checkpoint_dir


def test_stages_keep_columns_and_shrink(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.count() <= 3 * docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_each_stage_removes_its_own_faults(spark, tmp_path):
    """Invented prose, some of it copied, quoted from the benchmark or without any sentence."""
    rng = random.Random(11)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghijk", k=5)) for _ in range(12)) + "."
    texts = {i: "\n".join(sentence() for _ in range(12)) for i in range(40)}
    item = sentence()
    texts |= {100: texts[0], 101: texts[1] + " End.", 102: f"{texts[2]}\n{item}", 103: texts[3].replace(".", ""), 104: None, 105: "Short."}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, gone = set(texts), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        gone.append(left - ids)
        left = ids
    assert gone == [{103, 104, 105}, {100, 101}, {102}] and left == set(range(40))

    scratch = f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/innledger"
    tables = lambda: {os.path.join(name, run) for name in os.listdir(scratch) for run in os.listdir(f"{scratch}/{name}")}
    before = tables()
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} <= left and len(tables() - before) == 1  # the result itself
