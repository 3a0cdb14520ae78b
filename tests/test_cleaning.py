"""Hand-sized edge cases for the cleaning jobs and the fact."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, raw_frame, raw_scouts
from varzea import schema
from varzea.plans import cleaning, fact
from varzea.sources import MissingHeadersError


@pytest.fixture()
def raw_clubs(spark):
    rows = [
        ("1", "Azul", "a"),
        ("1", "Azul", "b"),
        ("01", "Azul", "c"),
        ("293", "Old A", "d"),
        ("293", "Old B", "e"),
        ("354", "Ceara", "f"),
        ("0293", "Raw", "g"),
        ("NA", "Sem Id", "h"),
    ]
    return raw_frame(spark, ["id", "nome_jogo", "nome_cbf"], rows)


@pytest.fixture()
def raw_rosters(spark):
    rows = {
        2014: [("10", "Zé", "1", "4"), ("10", "Zé", "1", "4")],
        2015: [("10", "Zé", "1", "5")],
        2016: [("10", "José", "354", "5"), ("20", "Rui", "293", "9")],
        2017: [("30", None, "354", "1")],
    }
    return {
        year: raw_frame(spark, [schema.ROSTER_ID_HEADER[year], "Apelido", "ClubeID", "PosicaoID"], r)
        for year, r in rows.items()
    }


@pytest.fixture()
def scouts(spark):
    rows = [
        dict(AtletaID="10", Rodada="1", ClubeID="1", Posicao="mei", Jogos="1", Pontos="5.0", G="1.0", ano="2014"),
        dict(AtletaID="10", Rodada="1", ClubeID="1", Posicao="mei", Jogos="1", Pontos="5.0", G="1", ano="2014"),
        dict(AtletaID="10", Rodada="1", ClubeID="1", Posicao="ata", Jogos="2", Pontos="5.0", G="1", ano="2014"),
        dict(AtletaID="20", Rodada="1", ClubeID="293", Posicao="xxx", Jogos="1", Pontos="NA", G="NA", ano="2018"),
        dict(AtletaID="30", Rodada="1", ClubeID="354", Posicao="gol", Jogos="1", Pontos="2", G="0", ano="2017"),
        dict(AtletaID="30", Rodada="1", ClubeID="354", Posicao="gol", Jogos="1", Pontos="2.0", G="0", ano="2017"),
        dict(AtletaID="10", Rodada="2", ClubeID="999", Posicao="mei", Jogos="2", Pontos="1.0", G="0", ano="2014"),
        dict(AtletaID="10", Rodada="3", ClubeID="NA", Posicao="mei", Jogos="3", Pontos="1.0", G="0", ano="2014"),
        dict(AtletaID="99", Rodada="1", ClubeID="1", Posicao="zag", Jogos="1", Pontos="1.0", G="0", ano="2014"),
    ]
    return raw_scouts(spark, rows)


def test_clean_clubs(raw_clubs):
    assert cleaning.clubs_before_cast(raw_clubs).count() == 6
    got = bag(cleaning.clean_clubs(raw_clubs).collect())
    assert got == bag([("Azul", 1), ("Atlhetico-PR", 293), ("Raw", 293), ("Ceará", 354), ("Sem Id", None)])


def test_curated_clubs(spark):
    clubs = spark.createDataFrame([("A", 206), ("B", 215), ("C", 288), ("C", 206), ("D", None)], "clube string, id_clube int")
    got = bag(cleaning.curated_clubs(clubs).collect())
    assert got == bag([("A", 288), ("B", 317), ("C", 288), ("D", None)])


def test_clean_rosters(raw_rosters):
    rosters = cleaning.clean_rosters(raw_rosters)
    assert rosters.columns == schema.ROSTER_COLUMNS
    assert rosters.count() == 5
    assert rosters.where(F.col("id_atleta") == 20).first().posicao is None


def test_rosters_union_by_name(spark):
    # A yearly file whose columns come in another order is still read by name.
    shuffled = raw_frame(spark, ["PosicaoID", "ClubeID", "Apelido", "ID"], [("4", "1", "Zé", "10")])
    row = cleaning.clean_rosters({2014: shuffled}).first()
    assert (row.id_atleta, row.atleta, row.id_clube, row.posicao) == (10, "Zé", 1, "Meia")


def test_clean_scouts(scouts):
    clean = cleaning.clean_scouts(scouts)
    assert clean.columns == schema.SCOUT_COLUMNS
    assert clean.count() == 8
    assert clean.where(F.col("id_atleta") == 20).first().posicao is None


def test_fact_edge_cases(scouts, raw_clubs, raw_rosters):
    clubs = cleaning.clean_clubs(raw_clubs)
    rosters = cleaning.clean_rosters(raw_rosters)
    clean = cleaning.clean_scouts(scouts)
    j1 = fact.join_club_name(clean, clubs)
    j2 = fact.join_roster_position(j1, rosters)
    j3 = fact.join_player_name(j2, fact.player_names(rosters))
    assert (j1.count(), j2.count(), j3.count()) == (7, 10, 22)
    built = fact.build_fact(scouts, clubs, rosters)
    assert built.columns == schema.FACT_COLUMNS
    got = bag(built.select("id_atleta", "atleta", "clube", "posicao", "pontos", "gol", "ano").collect())
    want = bag(
        [
            (10, "José", "Azul", "Atacante", "5.0", 1, 2014),
            (10, "José", "Azul", "Meia", "5.0", 1, 2014),
            (10, "Zé", "Azul", "Atacante", "5.0", 1, 2014),
            (10, "Zé", "Azul", "Meia", "5.0", 1, 2014),
            (20, "Rui", "Atlhetico-PR", None, "NA", None, 2018),
            (20, "Rui", "Raw", None, "NA", None, 2018),
            (30, None, "Ceará", "Goleiro", "2", 0, 2017),
            (30, None, "Ceará", "Goleiro", "2.0", 0, 2017),
        ]
    )
    assert got == want
    # Join-then-distinct gives the same table.
    assert bag(j3.drop("Jogos").select(*schema.FACT_COLUMNS).distinct().collect()) == bag(built.collect())


def test_season_correct_fact_matches_seasons(scouts, raw_clubs, raw_rosters):
    clubs = cleaning.clean_clubs(raw_clubs)
    rosters = cleaning.clean_rosters(raw_rosters)
    built = fact.build_season_correct_fact(scouts, clubs, rosters)
    got = bag(built.select("id_atleta", "atleta", "posicao", "ano").collect())
    # Player 10 has a 2014 roster row only as (Zé, Meia); 2018 has no roster; 30 matches 2017.
    assert got == bag([(10, "Zé", "Meia", 2014), (30, None, "Goleiro", 2017), (30, None, "Goleiro", 2017)])
    full = fact.build_fact(scouts, clubs, rosters)
    over = fact.overcount_rows(full, rosters)
    assert over.count() == 8 - 3
    assert bag(over.collect()) == bag(full.subtract(built).collect())


def test_missing_headers_stop_the_job(spark):
    bad = raw_frame(spark, ["AtletaID", "Rodada"], [("1", "1")])
    with pytest.raises(MissingHeadersError) as err:
        cleaning.clean_scouts(bad)
    assert "ClubeID" in str(err.value) and "GS" in str(err.value)
    roster_2017 = raw_frame(spark, ["ID", "Apelido", "ClubeID", "PosicaoID"], [("1", "a", "1", "1")])
    with pytest.raises(MissingHeadersError, match="AtletaID"):
        cleaning.clean_rosters({2017: roster_2017})
