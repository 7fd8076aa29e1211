"""Graph measures against a direct computation over the same trip counts."""

from __future__ import annotations

import time

import numpy as np

EDGES_SQL = "SELECT pu_location_id AS src, do_location_id AS dst, count(*) AS w FROM fct_trips GROUP BY 1, 2"


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted(set(edges.src) | set(edges.dst))
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges.itertuples(index=False):
        m[index[s], index[d]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    # Solve r = (1-d)/n + d * r P exactly.
    a = np.eye(n) - damping * p.T
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r))


def test_components_on_split_graph(spark):
    # Made-up fact rows: two separate groups of zones, {3, 5, 9} and {4, 7}, plus an isolated loop on 11.
    rows = [(3, 5), (9, 5), (7, 4), (11, 11)]
    fact = spark.createDataFrame(rows, "pu_location_id int, do_location_id int")
    from tripmarts.operators.graph import connected_components

    got = {r.location_id: r.component for r in connected_components(fact).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 4: 4, 7: 4, 11: 11}
