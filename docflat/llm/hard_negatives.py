"""Hard negatives for contrastive training: rows of another label that score almost as high.

Every anchor is compared with all rows, in square tiles that Spark deals out: a tile pairs one block
of anchors with one block of rows, and its scores come from one exact matrix product.  A tile keeps
only a heap of the best few rows for each anchor, and heaps of the same anchor merge into one, so no
list of all scores ever exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflat.llm.strassen import exact_product
from docflat.session import work_dir

#: Components are multiplied by this and rounded down to integers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores from this share of the positive's score, in percent, up to all of it.
LOWEST_PERCENT = 80
#: Rows of a block, on either side of a tile.
BLOCK = 8192
#: Anchors whose scores exist at the same time.
ANCHORS_AT_ONCE = 512
#: Columns whose highest score is looked at first when the best ones of a row are sought.
RUN = 128
_NOTHING = np.iinfo(np.int64).min


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of scaled integers."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(flat * SCALE)
    if len(scaled) and np.abs(scaled).max() >= 2.0 ** 62:
        raise OverflowError("a component is too large for integer scores")
    return scaled.astype(np.int64).reshape(len(column), len(scaled) // max(len(column), 1))


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row, which lies in one of the ``k`` runs with the highest maxima."""
    whole = scores.shape[1] // RUN * RUN
    if whole > k * RUN:
        runs = scores[:, :whole].reshape(len(scores), -1, RUN)
        best = np.argpartition(runs.max(axis=2), -k, axis=1)[:, -k:, None]
        scores = np.hstack([np.take_along_axis(runs, best, axis=1).reshape(len(scores), -1), scores[:, whole:]])
    return np.partition(scores, -k, axis=1)[:, -k]


def top_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; of equal ones, the first columns."""
    k = min(k, scores.shape[1])
    masked = np.where(allowed, scores, _NOTHING)
    least = _kth_highest(masked, k)[:, None]
    top = (masked >= least) & allowed
    tied = np.flatnonzero(np.count_nonzero(top, axis=1) > k)
    if len(tied):
        equal = top[tied] & (masked[tied] == least[tied])
        room = k - np.count_nonzero(top[tied] & ~equal, axis=1)
        top[tied] &= ~equal | (np.cumsum(equal, axis=1, dtype=np.int32) <= room[:, None])
    return np.nonzero(top)


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For some anchors at a time: which, their scores with all rows, equal labels and equal ids."""
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _vectors(rows["embedding"]).T
    own, own_labels, own_vectors = (anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(),
                                    _vectors(anchors["embedding"]))
    for at in range(0, len(own), ANCHORS_AT_ONCE):
        part = slice(at, at + ANCHORS_AT_ONCE)
        yield (part, exact_product(own_vectors[part], vectors), own_labels[part, None] == labels,
               own[part, None] == ids)


def _blocks(df: DataFrame) -> int:
    return df.count() // BLOCK + 1


def _compared(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to every pair of an anchor block and a row block of equal vector length.

    Both sides are copied once for each block of the other, so no task holds more than two blocks.
    """
    def own(n: int) -> Column:
        return F.expr(f"pmod(key, {n}L)")

    def every(n: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {n - 1}L)"))

    left = anchors.withColumns({"a": own(n_anchors), "r": every(n_rows)})
    right = rows.withColumns({"a": every(n_anchors), "r": own(n_rows)})

    def run(some_anchors: pa.Table, some_rows: pa.Table) -> pa.Table:
        some_rows = some_rows.sort_by("vec_id")
        found = compare(some_anchors, some_rows) if len(some_anchors) and len(some_rows) else []
        types = [(field.split()[0], pa.int64()) for field in schema.split(", ")]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * len(types)
        return pa.table(columns, pa.schema(types))

    tile = ["dims", "a", "r"]
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(run, schema)


def _best(heaps: DataFrame, group: list[str], score: str, row: str, k: int) -> DataFrame:
    """Merge heaps: the ``k`` best rows of each group, ranked; Spark also cuts them before its shuffle."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, lowest_percent: int = LOWEST_PERCENT) -> DataFrame:
    """The hardest negatives of every anchor's positives.

    ``vectors`` has vec_id, label and embedding, and ``is_anchor`` tells which rows are anchors.  A row's
    score is the integer inner product of its vector and the anchor's, after every component x became
    ``floor(256 * x)``.  Higher scores come first, ties by smaller vec_id.  An anchor's positives are its
    first ``positives`` rows of the same label.  Of the rows of other labels that score from
    ``lowest_percent`` percent of a positive's score up to all of it, the first ``negatives`` are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no part.
    Vectors of different lengths are not compared.  Repeated rows count once.  Rows that share a vec_id
    but differ otherwise stay apart, and are no positives or negatives of each other.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard-negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                          F.size("embedding").alias("dims"), F.xxhash64("vec_id", "label", "embedding").alias("key"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .distinct(), "rows")
    anchors = spark.read.parquet(f"{folder}/rows").where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    blocks = _blocks(anchors), _blocks(rows)
    # Two rows may share a vec_id, so that an anchor is known by both.
    anchor = ["anchor_id", "key"]

    def same_label(some_anchors: pa.Table, some_rows: pa.Table) -> list[tuple]:
        own, keys = some_anchors["vec_id"].to_numpy(), some_anchors["key"].to_numpy()
        ids, found = some_rows["vec_id"].to_numpy(), []
        for part, scores, alike, same in _tiles(some_anchors, some_rows):
            i, j = top_of_rows(scores, alike & ~same, positives)
            found.append((own[part][i], keys[part][i], ids[j], scores[i, j]))
        return found

    heaps = _compared(anchors, rows, *blocks, same_label,
                      "anchor_id long, key long, positive_id long, positive_score long")
    best = stored(_best(heaps, anchor, "positive_score", "positive_id", positives).drop("rank"), "positives")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id"), "key").agg(
        F.sort_array(F.collect_set("positive_score")).alias("limits"))

    def other_labels(some_anchors: pa.Table, some_rows: pa.Table) -> list[tuple]:
        own, keys = some_anchors["vec_id"].to_numpy(), some_anchors["key"].to_numpy()
        ids, found = some_rows["vec_id"].to_numpy(), []
        limits = np.full((len(own), positives), _NOTHING)
        for i, some in enumerate(some_anchors["limits"].to_pylist()):
            limits[i, :len(some)] = some
        for part, scores, alike, same in _tiles(some_anchors, some_rows):
            others = ~(alike | same)
            for top in limits[part].T[:, :, None]:
                # The smallest integer not below the given share of top, without passing 64 bits.
                least = top // 100 * lowest_percent - -(top % 100 * lowest_percent) // 100
                i, j = top_of_rows(scores, others & (scores <= top) & (scores >= least), negatives)
                found.append((own[part][i], keys[part][i], top[i, 0], ids[j], scores[i, j]))
        return found

    heaps = _compared(anchors.join(limits, ["vec_id", "key"]), rows, *blocks, other_labels,
                      "anchor_id long, key long, positive_score long, negative_id long, negative_score long")
    hardest = _best(heaps, [*anchor, "positive_score"], "negative_score", "negative_id", negatives)
    return best.join(hardest, [*anchor, "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
