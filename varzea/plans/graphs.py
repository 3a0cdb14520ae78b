"""Graph jobs over roster data: identity clusters and a transfer-flow ranking.

Both iterate DataFrame steps until a fixed point, cutting lineage with a
reliable checkpoint every few rounds so a long loop neither grows its plan nor
loses progress with an executor. Only scalars (how much changed) come back to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.functions import exact_sum, fold_name
from varzea.operators import materialize
from varzea.operators.components import connected_components
from varzea.operators.ranking import rank_by_value

# Rounds between two checkpoints, after each of which convergence is tested.
CHECK_EVERY = 5


def identity_links(rosters: DataFrame) -> DataFrame:
    """Edges (src, dst) linking ids that share a folded nickname, club and season.

    Each group of ids is linked as a star to its smallest id, never as all
    pairs, so a large group adds one edge per member.
    """
    named = (
        rosters.where(F.col("id_atleta").isNotNull() & F.col("atleta").isNotNull() & F.col("id_clube").isNotNull())
        .select("id_atleta", "atleta", "id_clube", "ano")
        .distinct()
        .withColumn("folded", fold_name("atleta"))
        .select("id_atleta", "folded", "id_clube", "ano")
        .distinct()
    )
    hubs = named.groupBy("folded", "id_clube", "ano").agg(F.min("id_atleta").alias("hub"))
    star = named.join(hubs, ["folded", "id_clube", "ano"]).where(F.col("id_atleta") != F.col("hub"))
    one_way = star.select(F.col("id_atleta").alias("src"), F.col("hub").alias("dst"))
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def player_identity_clusters(rosters: DataFrame) -> DataFrame:
    """Ids that likely denote one person, grouped transitively; clusters of two or more."""
    components = connected_components(identity_links(rosters))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").where(F.col("size") >= 2).select(
        F.col("node").alias("id_atleta"), F.col("component").alias("cluster_id"), "size"
    )


def merged_player_careers(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """One career per person, from round records and the clusters of ids that denote one person.

    A round recorded under several ids of a person counts once, with the
    largest value of each kind, as round records do for versions of one id.
    """
    people = clusters.select("id_atleta", F.col("cluster_id").alias("person_id"))
    person = F.coalesce("person_id", "id_atleta").alias("person_id")
    rounds = (
        records.join(people, "id_atleta", "left")
        .select(person, "id_atleta", "ano", "rodada", "pontos_num", "gol")
        .groupBy("person_id", "ano", "rodada")
        .agg(F.max("pontos_num").alias("pontos_num"), F.max("gol").alias("gol"), F.collect_set("id_atleta").alias("ids"))
    )
    return rounds.groupBy("person_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("player_ids"),
        F.min("ano").alias("first_ano"),
        F.max("ano").alias("last_ano"),
        F.countDistinct("ano").alias("seasons"),
        F.count("*").alias("rounds"),
        exact_sum("pontos_num").alias("points"),
        F.coalesce(F.sum("gol"), F.lit(0)).alias("gol"),
    )


def transfer_rank(flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """Random-walk (PageRank) score of clubs on the player-transfer graph.

    Edge weights are players moved from a to b summed over seasons; clubs
    without outgoing moves spread their score evenly over all clubs. Iterates
    until no score moves by more than ``tolerance``. rank = 1 + clubs with a
    strictly greater score.
    """
    weights = flows.groupBy(F.col("from_clube").alias("src"), F.col("to_clube").alias("dst")).agg(
        F.sum("players").cast("double").alias("w")
    )
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = materialize(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    nodes = materialize(
        weights.select(F.col("src").alias("id_clube")).union(weights.select(F.col("dst").alias("id_clube"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("id_clube", F.lit(0.0).alias("score"), F.lit(1).alias("rank"))
    has_out = out.select(F.col("src").alias("id_clube"), F.lit(True).alias("has_out"))
    scores = materialize(
        nodes.join(has_out, "id_clube", "left").select(
            "id_clube",
            F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
            F.lit(1.0 / n).alias("score"),
            F.lit(1.0).alias("moved"),
        )
    )
    everything = Window.partitionBy()
    for step in range(1, max_rounds + 1):
        # Score of clubs without outgoing moves, spread evenly over all clubs
        # (a window over the N-row score table).
        lost = F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))).over(everything), F.lit(0.0))
        inflow = edges.join(scores.select(F.col("id_clube").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("id_clube")
        ).agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        new_score = (
            F.lit((1.0 - damping) / n) + F.lit(damping / n) * F.col("lost") + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
        )
        scores = scores.withColumn("lost", lost).join(inflow, "id_clube", "left").select(
            "id_clube", "has_out", new_score.alias("score"), F.abs(new_score - F.col("score")).alias("moved")
        )
        if step % CHECK_EVERY == 0:
            scores = materialize(scores)
            if (scores.agg(F.max("moved")).first()[0] or 0.0) < tolerance:
                break
    else:
        raise RuntimeError(f"scores still moved after {max_rounds} rounds")

    return rank_by_value(scores.select("id_clube", "score"), [], "score", True).select("id_clube", "score", "rank")
