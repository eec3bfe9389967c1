"""Moves between brands and their ranking, against hand-worked rows and a direct solution.  All visits are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.rows import table
from visitscope.operators import brand_flows
from visitscope.plans import batch


def stops(spark, rows):
    start = dt.datetime(2019, 5, 1)
    return table(spark, "raw_visits", [
        {"user_id": u, "arrival_local": start + dt.timedelta(hours=h), "brand": b} for u, h, b in rows
    ])


def solved(moves: dict[tuple[str, str], int], brands: list[str]) -> np.ndarray:
    """The scores from a system of linear equations."""
    place = {b: i for i, b in enumerate(brands)}
    counts = np.zeros((len(brands), len(brands)))
    for (a, b), n in moves.items():
        counts[place[b], place[a]] = n
    out = counts.sum(axis=0)
    hand_on = np.where(out > 0, counts / np.where(out > 0, out, 1), 1 / len(brands))
    return np.linalg.solve(np.eye(len(brands)) - 0.85 * hand_on, np.full(len(brands), 0.15 / len(brands)))


def moves_of(raw) -> dict[tuple[str, str], int]:
    """Moves counted user by user."""
    by_user: dict[int, set] = {}
    for r in raw.where("brand IS NOT NULL").select("user_id", "arrival_local", "brand").collect():
        by_user.setdefault(r.user_id, set()).add((r.arrival_local, r.brand))
    moves: dict[tuple[str, str], int] = {}
    for seen in by_user.values():
        path = [b for _, b in sorted(seen)]
        for a, b in zip(path, path[1:]):
            if a != b:
                moves[a, b] = moves.get((a, b), 0) + 1
    return moves


def test_moves_cross_days_and_skip_repeats(spark):
    raw = stops(spark, [
        (1, 1, "A"), (1, 1, "A"), (1, 2, None), (1, 3, "B"), (1, 3, "A"),  # at one time, A comes before B
        (1, 24 * 40, "A"), (1, 24 * 40 + 1, "C"), (2, 5, "D"), (3, 5, "B"), (3, 30, "B"), (3, 60, "C"),
    ])
    got = {(r.brand, r.next_brand): r.moves for r in brand_flows.brand_moves(raw).collect()}
    assert got == {("A", "B"): 1, ("B", "A"): 1, ("A", "C"): 1, ("B", "C"): 1, **{(b, b): 0 for b in "ABCD"}}


@pytest.mark.parametrize("path", ["ABCABCABCDE"])
def test_scores_of_loops_chains_and_lone_brands(spark, path):
    raw = stops(spark, [(1, i, b) for i, b in enumerate(path)] + [(2, 0, "Z"), (3, 0, "X"), (3, 1, "Y"), (3, 2, "X")])
    rows = sorted(brand_flows.brand_flow_rank(raw).collect())
    expected = solved(moves_of(raw), [r.brand for r in rows])
    np.testing.assert_allclose([r.score for r in rows], expected, rtol=1e-6)


def test_no_stops_give_no_rows(spark):
    assert brand_flows.brand_flow_rank(stops(spark, [(1, 1, None)])).count() == 0


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_scores_of_whole_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = sorted(batch.brand_flow_rank(spark, folder).collect())
    brands = [r.brand for r in rows]
    moves = moves_of(spark.read.parquet(f"{folder}/raw_visits.parquet"))
    assert len(set(brands)) == len(brands)
    assert {r.brand: (r.moves_in, r.moves_out) for r in rows} == {
        b: (sum(n for (_, y), n in moves.items() if y == b), sum(n for (x, _), n in moves.items() if x == b)) for b in brands
    }
    np.testing.assert_allclose([r.score for r in rows], solved(moves, brands), rtol=1e-6)
    assert sum(r.score for r in rows) == pytest.approx(1)
