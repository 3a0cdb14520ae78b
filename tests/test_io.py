"""Raw CSV sources and delimited exports, written and read back for real."""

import os

import pytest
from pyspark.sql import functions as F
from varzea import schema
from varzea.operators import preview_text
from varzea.sources import raw, read_raw_csv


def test_read_raw_csv_latin1_with_dotted_headers(spark, scratch):
    path = os.path.join(scratch, "times_ids.csv")
    # Made-up club rows in the exporter's encoding and dialect.
    text = 'id,nome.jogo,nome.cbf\n293,"Atlético, PR",x\n354,Ceará,\n0293,NA,y\n'
    with open(path, "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    df = read_raw_csv(spark, path)
    assert df.columns == ["id", "nome.jogo", "nome.cbf"]
    assert all(isinstance(f.dataType, type(df.schema["id"].dataType)) for f in df.schema.fields)
    rows = df.select("id", F.col("`nome.jogo`").alias("n"), F.col("`nome.cbf`").alias("c")).collect()
    assert [tuple(r) for r in rows] == [("293", "Atlético, PR", "x"), ("354", "Ceará", None), ("0293", "NA", "y")]


def test_previews_write_small_and_large_numbers_without_exponents(spark):
    rows = spark.createDataFrame([(0.0001, "1E5", 1), (25000000.0, None, 2), (5.5, "x", 3)], "x float, t string, n int")
    assert [r.row_text for r in preview_text(rows, 3, "t").collect()] == ["0.0001;1E5;1", "5.5;x;3", "25000000;;2"]


def test_a_large_table_in_few_splits_is_spread_over_more_tasks(spark):
    rows = spark.range(100).coalesce(1)
    assert raw.spread(rows, 4).rdd.getNumPartitions() == 4
    assert raw.spread(rows, 4, stored_bytes=20 * raw.BYTES_PER_TASK).rdd.getNumPartitions() == 20
    assert raw.spread(rows, 1, stored_bytes=20 * raw.BYTES_PER_TASK).rdd.getNumPartitions() == 1
