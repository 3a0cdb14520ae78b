"""Graph jobs against brute-force versions on small made-up inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame
from varzea.plans import cleaning, graphs


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (7, 3), (20, 21), (21, 22), (22, 23), (23, 24), (24, 25), (30, 30)]
    both = edges + [(b, a) for a, b in edges]
    df = spark.createDataFrame(both, "src long, dst long")
    got = {r.node: r.component for r in graphs.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_identity_clusters_link_folded_names(spark):
    # Made-up roster rows: 1 and 2 share a folded nickname, club and season; 2 and 3 too,
    # one season later; 4 has the same name at another club.
    rows = {
        2014: [("1", "Zé Silva", "200", "4"), ("2", "ZÉ SILVA ", "200", "4"), ("4", "Zé Silva", "201", "4")],
        2015: [("2", "Rui", "300", "5"), ("3", "rui", "300", "5"), ("5", None, "300", "5")],
    }
    rosters = cleaning.clean_rosters(
        {y: raw_frame(spark, ["ID", "Apelido", "ClubeID", "PosicaoID"], r) for y, r in rows.items()}
    )
    got = sorted(tuple(r) for r in graphs.player_identity_clusters(rosters).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def _pagerank(weights, damping=0.85):
    nodes = sorted({a for a, _, _ in weights} | {b for _, b, _ in weights})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in weights:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, score / np.where(out > 0, out, 1), 0.0)
        lost = score[out == 0].sum()
        score = (1 - damping) / n + damping * (m @ spread + lost / n)
    return {node: score[index[node]] for node in nodes}


def test_transfer_rank_matches_power_iteration(spark):
    flows = [(2015, 1, 2, 3), (2016, 1, 2, 1), (2015, 2, 3, 2), (2016, 3, 1, 5), (2017, 3, 4, 1), (2017, 5, 1, 2)]
    df = spark.createDataFrame(flows, "ano int, from_clube int, to_clube int, players long")
    got = {r.id_clube: (r.score, r.rank) for r in graphs.transfer_rank(df, tolerance=1e-13).collect()}
    want = _pagerank([(a, b, w) for _, a, b, w in flows])
    assert set(got) == set(want)
    for node, score in want.items():
        assert got[node][0] == pytest.approx(score, abs=1e-9)
    assert sum(s for s, _ in got.values()) == pytest.approx(1.0, abs=1e-9)
    best = max(want, key=want.get)
    assert got[best][1] == 1


def test_jobs_on_sample_tables_match_brute_force(spark, small_dir):
    from varzea import jobs
    from varzea.functions.names import fold_text

    rosters = [r for r in jobs.clean_rosters(spark, small_dir).collect()]
    # Nickname variants per (player, folded form).
    variants = {}
    for r in rosters:
        if r.id_atleta is not None and r.atleta is not None:
            variants.setdefault((r.id_atleta, fold_text(r.atleta)), set()).add(r.atleta)
    want_variants = {k: sorted(v) for k, v in variants.items() if len(v) >= 2}
    got_variants = {(r.id_atleta, r.folded): list(r.variants) for r in jobs.name_variant_groups(spark, small_dir).collect()}
    assert got_variants == want_variants
    # Identity clusters: ids sharing folded nickname, club and season, transitively.
    groups = {}
    for r in rosters:
        if r.id_atleta is not None and r.atleta is not None and r.id_clube is not None:
            groups.setdefault((fold_text(r.atleta), r.id_clube, r.ano), set()).add(r.id_atleta)
    edges = [(min(ids), i) for ids in groups.values() for i in ids if i != min(ids)]
    labels = _union_find(edges)
    sizes = {}
    for node, label in labels.items():
        sizes[label] = sizes.get(label, 0) + 1
    want_clusters = {node: (label, sizes[label]) for node, label in labels.items() if sizes[label] >= 2}
    got_clusters = {r.id_atleta: (r.cluster_id, r.size) for r in jobs.player_identity_clusters(spark, small_dir).collect()}
    assert got_clusters == want_clusters
    # Transfer rank against power iteration on the same flows.
    flows = [(r.from_clube, r.to_clube, r.players) for r in jobs.club_transfer_flows(spark, small_dir).collect()]
    totals = {}
    for a, b, w in flows:
        totals[(a, b)] = totals.get((a, b), 0) + w
    want = _pagerank([(a, b, w) for (a, b), w in totals.items()]) if totals else {}
    got = {r.id_clube: r.score for r in jobs.club_transfer_rank(spark, small_dir).collect()}
    assert set(got) == set(want)
    for club, score in want.items():
        assert got[club] == pytest.approx(score, abs=1e-9)
