"""Hard negatives for training embeddings: near rows of another label, found by anchor.

Every task joins the anchors that it is given by a spanning tree of short
edges.  A row's score at an anchor can differ from its score at the parent by
no more than the edge's length times the row's norm, so most scores are bounded
without being computed.  Only rows whose bounds overlap a window that an anchor
asks for are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelwise.llm.storage import stored

FOUND_SCHEMA = "anchor_id bigint, window_id bigint, item_id bigint, score bigint"
#: Anchors of one tree, and rows that are bounded at a time; both bound a task's memory.
TREE_ANCHORS = 512
ROWS_AT_ONCE = 4096


class Anchors(NamedTuple):
    """Anchors with their vectors, and the windows of scores that each asks for, in order of the anchors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    window_anchor: np.ndarray
    window_id: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; missing components count as 0, those beyond ``width`` are cut."""
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


class AnchorTree:
    """A minimum spanning tree of a few anchors: their order, each one's parent and the edge between them."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        self.order, self.parent, self.edge = [0], np.full(n, -1), np.zeros(n)
        nearest = np.full(n, np.inf)
        nearest[0], last = -1, 0
        for _ in range(n - 1):
            distance = np.sqrt(((vectors - vectors[last]) ** 2).sum(axis=1))
            closer = distance < nearest
            nearest[closer], self.parent[closer] = distance[closer], last
            last = int(np.argmin(np.where(nearest < 0, np.inf, nearest)))
            self.edge[last], nearest[last] = nearest[last], -1
            self.order.append(last)

    def scores(self, rows: np.ndarray, asked: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the rows that may score within the window it asks for, and their scores.

        ``asked(anchor)`` is the lowest and highest score of interest and a mask of rows, or None.
        """
        norms = np.sqrt((rows**2).sum(axis=1))
        low, high = np.empty((2, len(self.vectors), len(rows)))
        for anchor in self.order:
            parent = self.parent[anchor]
            if parent < 0:
                low[anchor] = high[anchor] = rows @ self.vectors[anchor]
            else:
                reach = self.edge[anchor] * norms * (1 + 1e-9) + 1e-3
                np.subtract(low[parent], reach, out=low[anchor])
                np.add(high[parent], reach, out=high[anchor])
            window = asked(anchor)
            if window is None:
                continue
            near = np.flatnonzero((high[anchor] >= window[0]) & (low[anchor] <= window[1]) & window[2])
            if len(near):
                scores = rows[near] @ self.vectors[anchor]
                low[anchor, near] = high[anchor, near] = scores
                yield anchor, near, scores


def _finder(anchors: Anchors, same_label: bool, keep: int) -> Callable:
    """A task that finds the ``keep`` best of its rows in each window, of the anchor's label or of all others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.searchsorted(anchors.window_anchor, np.arange(len(anchors.ids) + 1))
        best_ids = np.zeros((len(anchors.window_id), keep), np.int64)
        best = np.full((len(anchors.window_id), keep), -np.inf)
        count = np.zeros(len(anchors.window_id), np.int64)
        trees = {
            at: AnchorTree(anchors.vectors[at : at + TREE_ANCHORS]) for at in range(0, len(anchors.ids), TREE_ANCHORS)
        }

        def visit(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
            for first, tree in trees.items():

                def asked(anchor: int) -> tuple | None:
                    windows = slice(bounds[first + anchor], bounds[first + anchor + 1])
                    if windows.start == windows.stop:
                        return None
                    lowest = np.maximum(anchors.low[windows], best[windows, -1]).min()
                    alike = labels == anchors.labels[first + anchor]
                    return lowest, anchors.high[windows].max(), alike if same_label else ~alike

                for anchor, near, scores in tree.scores(rows, asked):
                    other = ids[near] != anchors.ids[first + anchor]
                    near_ids, scores = ids[near][other], scores[other]
                    for window in range(bounds[first + anchor], bounds[first + anchor + 1]):
                        fits = (scores >= max(anchors.low[window], best[window, -1])) & (scores <= anchors.high[window])
                        if not fits.any():
                            continue
                        held = int(count[window])
                        all_scores = np.concatenate([best[window, :held], scores[fits]])
                        all_ids = np.concatenate([best_ids[window, :held], near_ids[fits]])
                        order = np.lexsort((all_ids, -all_scores))[:keep]
                        count[window] = len(order)
                        best[window, : len(order)], best_ids[window, : len(order)] = all_scores[order], all_ids[order]

        for batch in batches:
            ids, labels = batch.column("item_id").to_numpy(), batch.column("label").to_numpy()
            rows = _matrix(batch.column("vector"), anchors.vectors.shape[1])
            for at in range(0, len(ids), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                visit(ids[part], labels[part], rows[part])
        held = np.arange(keep) < count[:, None]
        window = np.nonzero(held)[0]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors.ids[anchors.window_anchor[window]], pa.int64()),
                pa.array(anchors.window_id[window], pa.int64()),
                pa.array(best_ids[held], pa.int64()),
                pa.array(best[held].astype(np.int64), pa.int64()),
            ],
            names=[x.split()[0] for x in FOUND_SCHEMA.split(", ")],
        )

    return find


def _collected(anchors: DataFrame) -> Anchors:
    """A bounded group of anchors, as the tasks need it."""
    rows = anchors.orderBy("label", "item_id").toArrow().combine_chunks()
    column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
    windows = column["windows"]
    at = np.repeat(np.arange(len(windows)), np.diff(windows.offsets.to_numpy()))
    fields = {name: windows.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("id", "low", "high")}
    ids, labels = (column[x].to_numpy(zero_copy_only=False) for x in ("item_id", "label"))
    return Anchors(ids, labels, _matrix(column["vector"]), at, fields["id"], fields["low"], fields["high"])


def _best_in_windows(items: DataFrame, anchors: DataFrame, same_label: bool, keep: int, at_once: int) -> DataFrame:
    """The ``keep`` best items in each window of each anchor, with their ``rank``; ties go to the smaller id."""
    groups = anchors.count() // at_once + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    parts = []
    for number in range(groups):
        some = _collected(anchors.where(group == number))
        if len(some.window_id):
            parts.append(items.mapInArrow(_finder(some, same_label, keep), FOUND_SCHEMA))
    if not parts:
        return items.sparkSession.createDataFrame([], f"{FOUND_SCHEMA}, rank int")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "item_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep), "best-in-windows")


def _whole_share(percent: int, score: str, up: bool) -> Column:
    """``percent`` hundredths of a whole score, rounded up or down without leaving whole numbers."""
    sign = -1 if up else 1
    value = F.col(score) * (sign * percent)
    return ((value - F.pmod(value, F.lit(100))) / 100 * sign).cast("double")


def mine_hard_negatives(
    items: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    anchors_at_once: int = 100_000,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score within a window.

    ``items`` has ``item_id``, ``label`` and ``vector``, whole numbers as
    doubles; a score is the inner product with the anchor, exact below 2**53.
    An anchor's positives are its ``positives`` best other rows of the same
    label.  A negative scores from ``window[0]`` to ``window[1]`` hundredths of
    the positive.  Higher scores come first, ties by the smaller id.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such a negative gives no row.

    Rows with a null id, label, vector or component take no part, of rows with
    the same id one does, and further columns are ignored.  Anchors go to the
    tasks ``anchors_at_once`` at a time, which bounds what is sent; each such
    group reads the items once for positives and once for negatives.
    """
    whole = F.expr("item_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    columns = [F.col("item_id").cast("bigint").alias("item_id"), F.col("label").cast("bigint").alias("label")]
    columns += [F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")]
    items = stored(items.where(whole).select(*columns).dropDuplicates(["item_id"]), "items")
    anchors = items.where("is_anchor").drop("is_anchor")
    items = items.drop("is_anchor")
    everything = F.array(
        F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    )
    near = _best_in_windows(items, anchors.withColumn("windows", everything), True, positives, anchors_at_once)
    near = near.select("anchor_id", F.col("item_id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = F.struct(
        F.col("positive_id").alias("id"),
        _whole_share(window[0], "positive_score", up=True).alias("low"),
        _whole_share(window[1], "positive_score", up=False).alias("high"),
    )
    windows = near.groupBy(F.col("anchor_id").alias("item_id")).agg(F.collect_list(wanted).alias("windows"))
    far = _best_in_windows(items, anchors.join(windows, "item_id"), False, negatives, anchors_at_once)
    far = far.withColumnsRenamed({"window_id": "positive_id", "item_id": "negative_id", "score": "negative_score"})
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
