"""What a player's points consist of: levels of form over time, and the worth of each statistic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.plans.rounds import COUNTERS

# An eigenvalue below this share of the largest counts as zero.
NEGLIGIBLE = 1e-11


def _finite_points(records: DataFrame) -> DataFrame:
    points = F.col("pontos_num")
    return records.where(points.isNotNull() & ~F.isnan(points) & (F.abs(points) < float("inf")))


def form_changes(records: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Rounds at which each player's scoring level changed.

    A player's records are cut into stretches so that the squared distances
    from each stretch's mean, plus ``penalty`` for each stretch after the
    first, are smallest. A player has at most one record for each round.
    """

    def find(player: pd.DataFrame) -> pd.DataFrame:
        player = player.sort_values(["ano", "rodada"])
        points = player["pontos_num"].to_numpy()
        cost, starts = best_levels(points, penalty)
        levels = player[["ano", "rodada"]].iloc[starts].to_dict("records")
        row = (player["id_atleta"].iloc[0], len(points), cost, levels, points[starts[-1] :].mean())
        return pd.DataFrame([row], columns=["id_atleta", "records", "cost", "level_starts", "current_level"])

    return (
        _finite_points(records)
        .select("id_atleta", "ano", "rodada", "pontos_num")
        .groupBy("id_atleta")
        .applyInPandas(
            find, "id_atleta int, records long, cost double, level_starts array<struct<ano: int, rodada: int>>, current_level double"
        )
    )


def best_levels(points: np.ndarray, penalty: float) -> tuple[float, list[int]]:
    """The lowest cost of cutting ``points`` into levels, and where each level starts.

    A start that is already dearer than the best cut up to some point by more
    than the penalty can never become the best later and is dropped.
    """
    centred = points - points.mean()  # keeps the sums below small
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, last = np.full(len(points) + 1, -penalty), np.zeros(len(points) + 1, int)
    open_ = np.array([0])
    for end in range(1, len(points) + 1):
        spread = squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        costs = best[open_] + np.maximum(spread, 0)
        best[end], last[end] = costs.min() + penalty, open_[costs.argmin()]
        open_ = np.append(open_[costs <= best[end]], end)
    starts, end = [], len(points)
    while end:
        end = int(last[end])
        starts.append(end)
    return float(best[-1]), starts[::-1]


def points_per_statistic(records: DataFrame) -> DataFrame:
    """How many points each statistic earned in each season, by least squares without a constant.

    Every task adds up the products of its records' counters and points, so one
    small matrix for each task and season is all that is gathered. Of several
    equally good solutions the one with the smallest squares holds.
    """
    used = _finite_points(records).where(" AND ".join(f"{c} IS NOT NULL" for c in COUNTERS))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for season, rows in batch.groupby("ano"):
                values = rows[[*COUNTERS, "pontos_num"]].to_numpy(float)
                records, products = found.get(season, (0, 0.0))
                found[season] = records + len(rows), products + values.T @ values
        rows = [(season, n, products.ravel()) for season, (n, products) in found.items()]
        yield pd.DataFrame(rows, columns=["ano", "records", "products"])

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        size = len(COUNTERS) + 1
        weights = least_squares(np.sum(parts["products"].tolist(), axis=0).reshape(size, size))
        return pd.DataFrame({"ano": parts["ano"].iloc[0], "statistic": COUNTERS, "weight": weights, "records": parts["records"].sum()})

    return (
        used.select("ano", *COUNTERS, "pontos_num")
        .mapInPandas(add_up, "ano int, records long, products array<double>")
        .groupBy("ano")
        .applyInPandas(solve, "ano int, statistic string, weight double, records long")
    )


def least_squares(products: np.ndarray) -> np.ndarray:
    """The shortest weights that minimise the squared error, from the products of all columns, the target being last."""
    squares, target = products[:-1, :-1], products[:-1, -1]
    scale = 1 / np.sqrt(np.where(np.diag(squares) > 0, np.diag(squares), 1))
    values, vectors = np.linalg.eigh(squares * scale[:, None] * scale)
    free = values <= NEGLIGIBLE * values.max(initial=0)
    kept = vectors[:, ~free]
    weights = scale * (kept @ ((kept.T @ (scale * target)) / values[~free]))
    # Without any effect on the error, these directions only make the weights longer.
    directions = np.linalg.qr(scale[:, None] * vectors[:, free])[0]
    return weights - directions @ (directions.T @ weights)
