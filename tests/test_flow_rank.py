"""Zone flow rank equals a dense linear solve of the damped random walk, dangling zones included."""

from __future__ import annotations

import numpy as np
import pytest

from taxilake import queries
from taxilake.operators.flow_rank import zone_flow_rank
from trip_rows import bronze, trip


def exact_rank(edges, damping=0.85):
    """Solve rank = (1-d)/N + d (P^T rank + dangling mass / N) with sum(rank) = 1, densely."""
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (u, v), c in edges.items():
        w[index[u], index[v]] += c
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    a = np.eye(n) - damping * p.T
    rank = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, rank / rank.sum()))


def edges_of(rows):
    edges = {}
    for r in rows:
        if r["PULocationID"] is not None and r["DOLocationID"] is not None:
            k = (r["PULocationID"], r["DOLocationID"])
            edges[k] = edges.get(k, 0) + 1
    return edges


def test_built_graph_with_dangling_zone_and_self_trips(spark):
    t = "2023-01-10 10:00:00"
    e = "2023-01-10 10:10:00"
    rows = [
        trip(t, e, zone=1, dropoff_zone=2),
        trip(t, e, zone=1, dropoff_zone=2),
        trip(t, e, zone=2, dropoff_zone=3),
        trip(t, e, zone=3, dropoff_zone=1),
        trip(t, e, zone=3, dropoff_zone=3),   # self-trip
        trip(t, e, zone=2, dropoff_zone=4),   # zone 4 is never a pickup: dangling
        trip(t, e, zone=None, dropoff_zone=1),  # null pickup: left out
        trip(t, e, zone=5, dropoff_zone=None),  # null drop-off: left out
        trip(t, e, passengers=0.0, zone=5, dropoff_zone=1),  # discarded by cleaning
    ]
    from taxilake.operators.cleaning import clean_trips

    silver = clean_trips(bronze(spark, rows))
    got = {r["zone"]: r["rank"] for r in zone_flow_rank(silver).collect()}
    want = exact_rank({(1, 2): 2, (2, 3): 1, (3, 1): 1, (3, 3): 1, (2, 4): 1})
    assert set(got) == set(want) == {1, 2, 3, 4}
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_match_dense_solve(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = queries.silver_clean(spark, folder).select("PULocationID", "DOLocationID").collect()
    want = exact_rank(edges_of(rows))
    got = {r["zone"]: r["rank"] for r in queries.zone_flow_rank(spark, folder).collect()}
    assert set(got) == set(want)
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
