"""Joins, ranking and ordinals against brute-force versions."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import bag
from varzea import schema
from varzea.operators import equi_join, mark_possible_matches, row_hashes
from varzea.operators.ranking import rank_by_value
from varzea.plans import fact

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
left_rows = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=3)), max_size=30)
right_rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", None])), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture], phases=[Phase.explicit, Phase.generate])
@given(left=left_rows, right=right_rows, how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_salted_join_equals_plain_join(spark, left, right, how):
    l_df = spark.createDataFrame(left, "k int, v int")
    r_df = spark.createDataFrame(right, "k int, w string")
    plain = bag(l_df.join(r_df, ["k"], how).collect())
    broadcast = bag(equi_join(l_df, r_df, ["k"], how).collect())
    # No broadcast and every key with more than one row salted.
    salted = bag(equi_join(l_df, r_df, ["k"], how, max_broadcast_rows=0, rows_per_task=1, skew="salt").collect())
    shuffled = bag(equi_join(l_df, r_df, ["k"], how, max_broadcast_rows=0, skew="runtime").collect())
    assert plain == broadcast == salted == shuffled


def test_salted_join_spreads_a_hot_key(spark):
    # One key holds most rows of the left side.
    left = spark.range(2000).select(F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    right = spark.createDataFrame([(7, "hot"), (7, "hot2"), (3, "cold")], "k long, w string")
    joined = equi_join(left, right, ["k"], max_broadcast_rows=0, rows_per_task=100, skew="salt")
    assert joined.count() == 1600 * 2
    per_task = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 3200


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture], phases=[Phase.explicit, Phase.generate])
@given(
    scouts=st.lists(st.tuples(keys, keys, st.sampled_from(["1", "2", "2.0", None])), max_size=20),
    clubs=st.lists(st.tuples(st.sampled_from(["A", "B", None]), keys), max_size=5),
    rosters=st.lists(st.tuples(keys, st.sampled_from(["x", "y", None]), st.sampled_from(["Meia", "Goleiro", None]), st.integers(2014, 2015)), max_size=10),
)
def test_dedup_before_join_equals_join_then_distinct(spark, scouts, clubs, rosters):
    s = spark.createDataFrame(scouts, "id_atleta int, id_clube int, pontos string")
    c = spark.createDataFrame(clubs, "clube string, id_clube int").distinct()
    r = spark.createDataFrame(rosters, "id_atleta int, atleta string, posicao string, ano int").distinct()
    brute = (
        s.join(c, "id_clube")
        .join(r.select("id_atleta", "posicao"), "id_atleta")
        .join(r.select("id_atleta", "atleta"), "id_atleta", "left")
        .distinct()
    )
    rewritten = equi_join(
        equi_join(s.distinct(), c, ["id_clube"]), fact._roster_pairs(r, ["id_atleta"]), ["id_atleta"]
    )
    cols = ["id_atleta", "id_clube", "pontos", "clube", "posicao", "atleta"]
    assert bag(brute.select(*cols).collect()) == bag(rewritten.select(*cols).collect())


def test_rank_by_value_matches_window_rank(spark):
    rows = [(g, v) for g in range(3) for v in [5.0, 5.0, 3.0, None, 1.0, 9.0, 3.0]]
    df = spark.createDataFrame(rows, "g int, v double")
    ranked = rank_by_value(df, ["g"], "v").select("g", "v", "rank", "dense_rank")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    brute = df.where(F.col("v").isNotNull()).select(
        "g", "v", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank")
    )
    assert bag(ranked.collect()) == bag(brute.collect())
    top = rank_by_value(df, ["g"], "v", max_rank=2).collect()
    assert sorted({r.v for r in top}) == [5.0, 9.0]


def test_runtime_split_marks_the_hot_partition(spark):
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # One key holds most rows of the left side.
        left = spark.range(20000).select(F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        right = spark.range(20000).select(F.col("id").alias("k"), F.lit("x").alias("w"))
        joined = equi_join(left, right, ["k"], max_broadcast_rows=0, skew="runtime")
        assert len(joined.collect()) == 20000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isSkewJoin=true" in plan or "skew=true" in plan
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_row_hashes_tell_nulls_and_places_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None), (None, None), ("", "")]
    hashed = spark.createDataFrame(rows, "x string, y string").select(*row_hashes(["x", "y"])).collect()
    assert len(set(hashed)) == len(set(rows)) and hashed[0] == hashed[4]


def test_possible_matches_miss_no_key_and_shuffle_no_row(spark):
    keys = spark.createDataFrame([(i, None) for i in range(0, 3000, 30)] + [(None, "x")], "k int, w string")
    rows = spark.createDataFrame([(i, None, i) for i in range(3000)] + [(None, "x", -1), (None, None, -2)], "k int, w string, v int")
    marked = mark_possible_matches(rows, keys, ["k", "w"], "maybe", bits=64_000)
    assert marked.columns == ["k", "w", "v", "maybe"]
    found = {r.v: r.maybe for r in marked.collect()}
    assert len(found) == 3002 and all(found[v] for v in (-1, *range(0, 3000, 30)))
    assert sum(found.values()) < 130
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
