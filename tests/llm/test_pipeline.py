"""The stages on a small made-up corpus."""

import random

import corpus_pipeline as cp
from orderly.session import new_run_dir


def test_stages_keep_clean_documents(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 8))) for _ in range(3000)]
    text = {i: " ".join(rng.choices(words, k=120)) for i in range(40)}
    item = " ".join(rng.choices(words, k=30))
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in text.items()]
    rows += [(50, text[4], "en", "b", 1), (4, text[4], "en", "b", 1), (None, text[5], "en", None, None)]  # copies
    rows += [(60, "too short", "en", "a", 9), (61, None, None, None, None), (62, "again and again " * 60, "en", "a", 1)]
    rows += [(63, text[7][:300] + " " + item + " " + text[8][:300], "en", "a", 1)]
    folder = new_run_dir(spark, "test-tables")
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kind).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = cp.documents(spark, folder)
    kept = []
    for name, stage in cp.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema == cp.documents(spark, folder).schema, name
        kept.append(sorted(str(r.doc_id) for r in docs.collect()))
    clean = sorted(map(str, text))
    assert kept[1] == sorted([*clean, "63"]) and kept[2] == clean
    mix = cp.mixed(spark, docs, folder)
    assert mix.columns == docs.columns
    total = cp.run(spark, folder)
    assert total.count() == mix.count() > 40
    assert cp.mixed(spark, docs.limit(0), folder).count() == 0
