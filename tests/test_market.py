"""Transfer values and availability on a few rows worked out by hand."""

from pyspark.sql import functions as F

from tests.helpers import bag, raw_scouts
from varzea.plans import market, rounds
from varzea.plans.cleaning import clean_scouts


def test_moves_cost_the_first_price_of_the_season(spark):
    moves = spark.createDataFrame(
        [(1, 2015, 10, 20), (2, 2015, 20, 10), (3, 2015, 10, 20)], "id_atleta int, ano int, from_clube int, to_clube int"
    )
    prices = [(1, 2015, 1, float("nan")), (1, 2015, 2, 5.0), (1, 2015, 3, 9.0), (2, 2015, 4, 2.5), (3, 2014, 1, 7.0)]
    records = spark.createDataFrame(prices, "id_atleta int, ano int, rodada int, preco float")
    assert bag(market.transfer_value_by_club(moves, records).collect()) == [(10, 2015, 2.5, 5.0, 1, 2, 1), (20, 2015, 5.0, 2.5, 2, 1, 1)]


def test_latest_status_beside_points(spark):
    def row(status, points, day, player="1"):
        return {"AtletaID": player, "Rodada": "1", "ano": "2015", "Pontos": points, "mes": "5", "dia": day}, status

    # Made-up reports: the last day of player 1 disagrees with itself.
    rows = [row("Nulo", "3.5", "1"), row("Dúvida", "0", "2"), row("Provável", "0", "2"), row("Provável", "0", "2"), row(None, "0", "1", "2")]
    raw = None
    for values, status in rows:
        one = raw_scouts(spark, [values]).withColumn("Status", F.lit(status).cast("string"))
        raw = one if raw is None else raw.unionByName(one)
    found = market.player_round_availability(raw, rounds.round_records(clean_scouts(raw)))
    assert bag(found.collect()) == bag([(1, 2015, 1, "Dúvida", 3.5, True), (1, 2015, 1, "Provável", 3.5, True), (2, 2015, 1, None, 0.0, False)])
    shares = {r.status: r.scored_share for r in market.status_reliability(found).collect()}
    assert shares == {"Dúvida": 1.0, "Provável": 1.0, None: 0.0}
