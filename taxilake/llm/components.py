"""Connected components of a graph held in DataFrames.

Each round brings the links of a node together, merges what hangs together in
each task, and points every node at the smallest one found. Then each node
follows its target's own link. When nothing changes, every node points straight at the
smallest of its component. Links are dealt out by their larger end, so
the many links of a component's smallest node are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import checkpointed


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of one task's links with the smallest node it is linked to there, however far away."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        path = []
        while (above := parent.setdefault(node, node)) != node:
            path.append(node)
            node = above
        for below in path:
            parent[below] = node
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            high, low = sorted((top(a), top(b)), reverse=True)
            parent[high] = low
    pairs = [(node, low) for node in parent if (low := top(node)) != node]
    columns = [pa.array([p[side] for p in pairs], pa.int64()) for side in (0, 1)]
    yield pa.RecordBatch.from_arrays(columns, ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of each component, which is the root.

    ``links`` has two bigint columns. Links may repeat and may run either way.
    """
    a, b = links.columns
    current = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    before = None
    while True:
        merged = checkpointed(current.repartition("node").mapInArrow(_merged, "node bigint, root bigint"))
        state = merged.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return merged
        before = state
        onward = merged.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("next"))
        current = merged.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
