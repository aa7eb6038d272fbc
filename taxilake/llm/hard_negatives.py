"""Mining hard negatives for contrastive training, by the threshold algorithm.

For each anchor this finds the rows of its own label that are most like it, the positives, and for each positive the rows of
other labels that are nearly as like the anchor. Likeness is the inner product of whole-number vectors, so
scores are exact.

Rows are dealt into parts of bounded size, and every anchor is sent to every part. A part keeps one
list of its rows for each dimension, sorted by their component (:class:`SortedLists`). An anchor reads all lists at
once, from the top or the bottom by the sign of its own component. Each row that turns up is scored in full. What
has not turned up yet can't score more than the components at the present depth would, so reading ends once
that threshold lies below all that is still wanted. The best rows of all parts are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import checkpointed

#: Rows that one task holds at once.
PART_ROWS = 32_768
#: Share of a list that is read before the threshold is first looked at; it doubles each time.
FIRST_READ = 1 / 64
#: Scores between tasks, as inner products of longs don't fit in a long, and the largest of them.
SCORE, MOST_SCORE = "decimal(38,0)", 10**38 - 1
LONGS = (-(1 << 63), (1 << 63) - 1)


class SortedLists:
    """Rows of one part, with a list for each dimension and direction."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        rising = np.argsort(matrix, axis=0, kind="stable").T
        self.lists = np.concatenate([rising[:, ::-1], rising]).astype(np.int32)
        self.values = np.take_along_axis(np.concatenate([matrix.T, matrix.T]), self.lists, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[int, int]], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Some rows and their scores, among them the ``most`` best allowed rows of each window of scores and all that equal the last of these."""
        size, dimensions = self.matrix.shape
        lists = np.arange(dimensions) + dimensions * (anchor < 0)
        seen = np.zeros(size, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, self.matrix.dtype)
        depth, step = 0, max(1, int(size * FIRST_READ))
        while depth < size:
            found = np.zeros(size, bool)
            found[self.lists[lists, depth : depth + step]] = True
            fresh = np.flatnonzero(found & ~seen)
            seen |= found
            depth, step = min(size, depth + step), 2 * step
            fresh = fresh[allowed[fresh]]
            rows, scores = np.append(rows, fresh), np.append(scores, self.matrix[fresh] @ anchor)
            threshold = self.values[lists, depth - 1] @ anchor
            if seen.all() or all(threshold < self._least_wanted(scores, *window, most) for window in windows):
                break
        return rows, scores

    @staticmethod
    def _least_wanted(scores: np.ndarray, low: int, high: int, most: int) -> int:
        """The lowest score that could still change what a window holds."""
        within = np.sort(scores[(scores >= low) & (scores <= high)])
        return within[-most] if len(within) >= most else low


def _exact(matrix: np.ndarray, largest: int) -> np.ndarray:
    """``matrix`` in the smallest type that holds inner products with components up to ``largest`` without rounding."""
    bound = max(1, matrix.shape[1]) * max(1, largest) * max(1, largest)
    return matrix.astype(np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _best_within(rows: np.ndarray, scores: np.ndarray, low: int, high: int, most: int) -> np.ndarray:
    """Places of the ``most`` best scores from ``low`` to ``high``, equal ones in order of their rows."""
    within = np.flatnonzero((scores >= low) & (scores <= high))
    if len(within) > most:
        within = within[scores[within] >= np.sort(scores[within])[-most]]
    within = within[np.argsort(rows[within])]
    return within[np.argsort(-scores[within], kind="stable")][:most]


def _windows(scores: list[int] | None, low: int, high: int) -> list[tuple[int, int]]:
    """For each positive's score, the lowest and highest score of its negatives; everything if there are no positives yet."""
    if scores is None:
        return [(float("-inf"), float("inf"))]
    return [(-(-low * int(score) // 100), high * int(score) // 100) for score in scores]


def _best(rows: DataFrame, parts: int, largest: int, most: int, low: int = 0, high: int = 0) -> DataFrame:
    """The best rows of each part for the anchors among ``rows``: of their own label, or by ``scores`` of the others.

    Rows come as (number, id, label, vector, scores, probe); a probe is an anchor on its way to every part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, lists = None, [], {}

        def lists_for(label: int | None) -> tuple[SortedLists, np.ndarray, np.ndarray, np.ndarray]:
            """Lists over the rows with a label, or over all rows, in order of id."""
            if label not in lists:
                numbers, labels = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in (2, 4))
                ids = np.array([i for b in held for i in b.column(3).to_pylist()], object)
                chosen = np.lexsort((numbers, [LONGS[0] if i is None else i for i in ids]))
                chosen = chosen if label is None else chosen[labels[chosen] == label]
                matrix = np.concatenate([_matrix(b.column(5)) for b in held])[chosen]
                lists[label] = SortedLists(_exact(matrix, largest)), numbers[chosen], ids[chosen], labels[chosen]
            return lists[label]

        for batch in batches:
            kinds = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)])
            cuts = np.append(np.flatnonzero(np.any(np.diff(kinds, prepend=-1) != 0, axis=0)), len(batch))
            for start, end in zip(cuts, cuts[1:]):
                piece = batch.slice(start, end - start)
                if piece.column(0)[0].as_py() != part:
                    part, held, lists = piece.column(0)[0].as_py(), [], {}
                if not piece.column(1)[0].as_py():
                    held.append(piece)
                    continue
                if not held:
                    continue
                found = []
                anchors = _exact(_matrix(piece.column(5)), largest)
                for anchor, number, label, scores in zip(anchors, *(piece.column(c).to_pylist() for c in (2, 4, 6))):
                    index, numbers, ids, labels = lists_for(label if scores is None else None)
                    allowed = numbers != number if scores is None else labels != label
                    windows = _windows(scores, low, high)
                    rows, values = index.search(anchor, allowed, windows, most)
                    for score, (least, greatest) in zip(scores or [None], windows):
                        within = _best_within(rows, values, least, greatest, most)
                        exact = [max(-MOST_SCORE, min(MOST_SCORE, int(v))) for v in values[within]]
                        found += [(number, score, *row) for row in zip(numbers[rows[within]].tolist(), ids[rows[within]].tolist(), exact)]
                wide = pa.decimal128(38, 0)
                columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate([pa.int64(), wide, pa.int64(), pa.int64(), wide])]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "positive_score", "number", "id", "score"])

    own = rows.where("NOT probe").withColumn("part", F.pmod(F.xxhash64("number"), F.lit(parts)).cast("int"))
    sent = rows.where("probe").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    stream = own.unionByName(sent).select("part", "probe", "number", "id", "label", "vector", "scores")
    dealt = stream.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "probe")
    found = dealt.mapInArrow(run, f"anchor bigint, positive_score {SCORE}, number bigint, id bigint, score {SCORE}")
    order = Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "id", "number")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows that ``anchors`` picks.

    ``vectors`` has the columns id, label and vector; components are multiplied by ``scale`` and rounded down. An anchor's
    positives are its best other rows of the same label. Their negatives are the best rows of other labels that score
    from ``low`` to ``high`` percent of the positive. Equal scores go by id.

    Rows without a label or vector, or with a component that is null or not finite, take no part. Short vectors are filled
    up with zeros. Rows that repeat an id are rows of their own. Scores beyond the range of a long are shown as its ends.
    """
    good = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    valid = vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(good)
    chosen = valid.select(
        F.monotonically_increasing_id().alias("number"), F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")
    )
    rows = checkpointed(chosen)  # stored, as row numbers must not change
    size = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()
    count, dimensions, largest = size[0], size[1] or 0, size[2] or 0
    parts = max(-(-count // PART_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    none = F.lit(None).cast(f"array<{SCORE}>")
    everything = rows.select("number", "id", "label", "vector", none.alias("scores"), F.lit(False).alias("probe"))
    asking = rows.where("anchor").select("number", "id", "label", "vector", none.alias("scores"), F.lit(True).alias("probe"))

    best = checkpointed(_best(everything.unionByName(asking), parts, largest, positives))
    wanted = best.groupBy(F.col("anchor").alias("number")).agg(F.collect_set("score").alias("scores"))
    asking = asking.drop("scores").join(wanted, "number")
    found = _best(everything.unionByName(asking), parts, largest, negatives, low, high)

    pairs = best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = rows.where("anchor").select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id"))

    def shown(score: str) -> Column:
        return F.greatest(F.lit(LONGS[0]), F.least(F.lit(LONGS[1]), F.col(score))).cast("long")

    return pairs.join(found, ["anchor", "positive_score"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), shown("positive_score").alias("positive_score"), shown("score").alias("negative_score")
    )
