"""Prepare the documents of a corpus for training a language model.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame. ``run`` applies all stages in order. Every
stage's result is written to shared storage and read again by the next, so a
run that loses executors repeats only parts of one stage.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import exact_dedup, jaccard_join, jobs, packing, paragraphs, toxicity
from varzea.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels)
    if not model.fitted:
        warnings.warn("no document has a label: none is dropped as toxic", stacklevel=2)
        return docs
    # The documents may have a score of their own.
    own = [f"own_{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*["text" if c == "text" else name for c, name in zip(docs.columns, own, strict=True)])
    return toxicity.score_toxicity(renamed, model).where(F.col("score") < jobs.TOXIC_FROM).drop("score").toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with similar texts."""
    return jaccard_join.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has."""
    cut = paragraphs.drop_repeated_paragraphs(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay out the documents' tokens in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
