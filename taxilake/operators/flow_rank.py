"""Zone importance in the trip flow network: a damped random walk iterated to its fixed point.

Nodes are zones seen as pickup or drop-off (both ids non-null); the weight
of u -> v is the number of trips, self-trips included. With N nodes and
W(u) the trips leaving u, the rank is the solution, summing to 1, of

    rank(v) = (1 - d) / N + d * (sum over u with W(u) > 0 of rank(u) * w(u, v) / W(u)
                                + (sum of rank(u) over u with W(u) = 0) / N)

Because the mass of dangling zones (W(u) = 0) is spread uniformly, like the
teleport term, the rank is proportional to the fixed point x of

    x(v) = (1 - d) / N + d * sum over u of x(u) * w(u, v) / W(u)

so the iteration needs no global sum per step: each step is one join of the
current vector with the edges and one sum per destination. The result is
normalised once at the end.

Execution: trips are aggregated into one row per edge (map-side partial
counts), transition probabilities are checkpointed once, and every
``check_every`` steps the vector is checkpointed (cutting lineage) and the
L1 change of the last step decides whether to stop. The vector has one row
per node; it is broadcast only when the counted number of nodes is at most
``broadcast_max_nodes``, otherwise joined by shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.schemas import DROPOFF_ZONE, ZONE

log = logging.getLogger("taxilake.flow_rank")


def flow_edges(silver: DataFrame) -> DataFrame:
    """Trips per (src, dst) zone pair among trips with both zone ids."""
    trips = silver.where(F.col(ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
    return trips.groupBy(F.col(ZONE).alias("src"), F.col(DROPOFF_ZONE).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def zone_flow_rank(
    silver: DataFrame,
    damping: float = 0.85,
    tolerance: float | None = None,
    max_iterations: int = 1000,
    check_every: int = 10,
    broadcast_max_nodes: int = 2_000_000,
) -> DataFrame:
    """One row per zone: zone, rank (ranks sum to 1).

    ``tolerance`` bounds the L1 change of the last step; by default it is
    set so every rank is within a relative 1e-8 of the fixed point.
    """
    edges = flow_edges(silver)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = (
        links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct().checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("zone"), F.lit(0.0).alias("rank"))
    if tolerance is None:
        # Error to the fixed point is at most d / (1 - d) times the last change, and
        # every entry is at least (1 - d) / N.
        tolerance = 1e-8 * ((1.0 - damping) / n) * ((1.0 - damping) / damping)
    small = n <= broadcast_max_nodes
    nodes_side = F.broadcast(nodes) if small else nodes
    teleport = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        vec = F.broadcast(x) if small else x
        contrib = links.join(vec, links["src"] == vec["node"]).groupBy("dst").agg(
            F.sum(F.col("x") * F.col("p")).alias("c")
        )
        joined = contrib.join(nodes_side, contrib["dst"] == nodes_side["node"], "right")
        return joined.select("node", (teleport + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("x"))

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iterations:
        for _ in range(check_every - 1):
            x = step(x)
        previous = x.checkpoint()
        x = step(previous).checkpoint()
        done += check_every
        change = (
            previous.withColumnRenamed("x", "old")
            .join(x, "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("old"))))
            .first()[0]
        )
        log.info("flow rank: %d iterations, last L1 change %.3g", done, change)
        if change <= tolerance:
            break
    else:
        raise RuntimeError(f"flow rank still moved by {change:.3g} after {done} steps; {tolerance:.3g} is allowed")
    total = x.agg(F.sum("x"))
    return x.select(F.col("node").alias("zone"), (F.col("x") / total.scalar()).alias("rank"))
