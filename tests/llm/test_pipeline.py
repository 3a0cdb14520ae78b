"""The corpus pipeline and its storage over small tables."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from varzea.llm.storage import stored, stored_alone


def test_tables_stored_on_the_way_are_deleted(spark):
    inner = []

    def make():
        inner.append(stored(spark.range(5), "inner"))
        return inner[0].where("id > 2")

    found = stored_alone(make, "outer")
    assert found.count() == 2
    assert not os.path.exists(inner[0].inputFiles()[0].removeprefix("file://").rpartition("/")[0])


def test_pipeline_keeps_clean_documents_and_their_columns(spark, scratch, tokenizer_file, monkeypatch):
    rng = random.Random(3)
    own = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    passage, copy = own(60), own(90)
    texts = {1: copy, 2: copy, 3: copy.replace(copy.split()[4], "changed"), 4: f"{own(70)}\n{passage}", 5: f"{own(70)}\n{passage}", 6: None, 7: own(80)}
    rows = [(i, t, "en", "made up", len(t or ""), 0.5, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, _cuts string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i == 7)) for i in (1, 4, 5, 7)]
    for folder, rows in (("some", labels), ("none", [])):
        os.makedirs(f"{scratch}/{folder}")
        os.symlink(f"{scratch}/documents.parquet", f"{scratch}/{folder}/documents.parquet")
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{folder}/labels.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline.jobs, "TOXIC_FROM", 2.0)  # four labels make no useful model
        judged = corpus_pipeline.drop_toxic(spark, kept, f"{scratch}/some")
        assert judged.columns == kept.columns and [r.score for r in judged.collect()] == [0.5] * len(texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, f"{scratch}/none"), "kept")
        assert kept.columns == docs.columns
    left = {r.doc_id: r for r in kept.collect()}
    assert left.keys() == {1, 4, 5, 6, 7} and all(r.score == 0.5 and r._cuts == "x" for r in left.values())
    assert passage in left[4].text and passage not in left[5].text and left[7].text == texts[7]
    packed = corpus_pipeline.run(spark, f"{scratch}/none")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left.keys()
    assert packed.agg(F.max("length")).first()[0] <= 4096
