"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Every vector has a home cell, that of its closest centroid.  It also visits the cells whose
border is near.  Of two similar vectors with different homes, the border between these runs
closer to one of them than half their distance, so at least that one visits the other and no
link is lost.  Cells are cut into blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.components import smallest_reachable
from docflat.session import read_table, work_dir

SIMILARITY = 0.98
#: Centroids are fitted on a random sample of about this many vectors; all vectors are assigned.
SAMPLE = 20_000
#: Rows of one side of a block.
BLOCK = 2_000
#: Elements of the largest matrix of vectors by cells.
MATRIX = 4_000_000


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit ``vectors``; a cell that empties starts again at a random vector."""
    rng = np.random.default_rng(7)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        spare = vectors[rng.integers(0, len(vectors), len(centroids))]
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), spare)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as unit rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = rows.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_visited(vectors: np.ndarray, centroids: np.ndarray,
                  similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and a table of the cells that it visits.

    These are its home and all cells beyond a border plane that is no further away than half the
    distance of two unit vectors with the least similarity.
    """
    close = vectors @ centroids.T
    home = close.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids[home] @ centroids.T, 0))
    margin = math.sqrt(2 - 2 * similarity) / 2 + 1e-6
    visited = close - close[np.arange(len(home)), home][:, None] >= -margin * apart - 1e-9
    visited[np.arange(len(home)), home] = True
    return home, visited


def block_links(linked: np.ndarray, mutual: np.ndarray, home_ids: np.ndarray, member_ids: np.ndarray,
                home_copies: np.ndarray, member_copies: np.ndarray,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the linked vectors of two blocks, their partners (copies counted) and the smallest
    id that each can reach within the blocks.

    ``linked`` is a table of home vectors by members.  Where ``mutual`` is set, the pair also
    meets in the member's home cell, and the member's partner is counted there.
    """
    i, j = np.nonzero(linked)
    once = ~mutual[i, j]
    ids, at = np.unique(np.concatenate([home_ids[i], member_ids[j]]), return_inverse=True)
    counted = np.zeros(len(ids), np.int64)
    np.add.at(counted, at[:len(i)], member_copies[j])
    np.add.at(counted, at[len(i):][once], home_copies[i[once]])
    i, j = at[:len(i)], at[len(i):]
    label = np.arange(len(ids))
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return ids, counted, ids[label]


def vector_links(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Near-duplicates among vectors of the same label.

    ``vectors`` has vec_id, embedding and label.  Two vectors are linked if their labels are
    equal and not null and their cosine, in double precision, reaches ``similarity``.  Returns
    one row per vector: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id that links reach) and kept (whether that is the vector itself).

    Null, empty and zero vectors, and those with null or non-finite components, link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared once.  Rows with a
    null id come back with no link and a null component, and are kept.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-links")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding").withColumns({
        "k1": F.xxhash64("embedding"), "k2": F.xxhash64(F.lit(1), "embedding"),
        "dims": F.size("embedding"), "usable": F.coalesce(usable, F.lit(False))})
    keys = ["label", "k1", "k2"]
    first = stored(rows.where("usable").groupBy(*keys).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "first")
    distinct = stored(rows.where("usable").join(first, keys).where("vec_id = first").dropDuplicates(keys).select(
        F.col("vec_id").alias("id"), "label", "dims", "embedding", "copies"), "distinct")
    size = distinct.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    main_dims, count = size
    sample = distinct.where(F.col("dims") == main_dims).select("embedding") \
        .sample(min(1.0, SAMPLE / count), seed=11).toArrow()
    cells = math.isqrt(count) // 8 + 1
    centroids = spherical_kmeans(_matrix(sample["embedding"]), cells) if len(sample) else None

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, MATRIX // cells)
        for batch in (b.slice(at, step) for b in batches for at in range(0, len(b), step)):
            for dims in set(batch["dims"].to_pylist()):
                part = batch.filter(pc.equal(batch["dims"], dims))
                if dims == main_dims and centroids is not None:
                    home, visited = cells_visited(_matrix(part["embedding"]), centroids, similarity)
                else:
                    home, visited = np.zeros(len(part), int), np.ones((len(part), 1), bool)
                row, cell = np.nonzero(visited)
                visits = pa.array([bits.tobytes() for bits in np.packbits(visited, axis=1)], pa.binary())
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cell), pa.array(home[row]), visits.take(pa.array(row))],
                    [*part.schema.names, "cell", "home_cell", "visits"])

    placed = stored(distinct.mapInArrow(
        assign, "id long, label {}, dims int, embedding {}, copies long, cell long, home_cell long, visits binary"
        .format(*[distinct.schema[c].dataType.simpleString() for c in ("label", "embedding")])),
        "placed").withColumn("home", F.expr("cell = home_cell"))
    group = ["label", "dims", "cell"]
    blocks = placed.groupBy(*group).agg(
        F.expr(f"count_if(home) div {BLOCK} + 1").alias("home_blocks"),
        F.expr(f"count(*) div {BLOCK} + 1").alias("member_blocks"))
    placed = placed.join(blocks, group)
    home_block = F.expr("pmod(xxhash64(id), home_blocks)")
    member_block = F.expr("pmod(xxhash64(id), member_blocks)")
    sides = placed.where("home").withColumns({
        "hb": home_block, "mb": F.explode(F.expr("sequence(0, member_blocks - 1)"))}).unionByName(
        placed.withColumns({
            "home": F.lit(False), "visits": F.lit(None).cast("binary"),
            "mb": member_block, "hb": F.explode(F.expr("sequence(0, home_blocks - 1)"))}))

    def compare(table: pa.Table) -> pa.Table:
        homes, members = table.filter(table["home"]), table.filter(pc.invert(table["home"]))
        found = (np.empty(0, np.int64),) * 3
        if len(homes) and len(members):
            ids, partner_ids = homes["id"].to_numpy(), members["id"].to_numpy()
            linked = _matrix(homes["embedding"]) @ _matrix(members["embedding"]).T >= similarity
            linked &= ids[:, None] != partner_ids[None]
            visits = np.frombuffer(b"".join(homes["visits"].to_pylist()), np.uint8).reshape(len(homes), -1)
            mutual = np.unpackbits(visits, axis=1)[:, members["home_cell"].to_numpy()].astype(bool)
            found = block_links(linked, mutual, ids, partner_ids,
                                homes["copies"].to_numpy(), members["copies"].to_numpy())
        return pa.table(dict(zip(("id", "n_links", "root"), found)))

    links = stored(sides.select(*group, "hb", "mb", "home", "home_cell", "visits", "id", "copies", "embedding")
                   .groupBy(*group, "hb", "mb")
                   .applyInArrow(compare, "id long, n_links long, root long"), "links")
    partners = links.groupBy("id").agg(F.sum("n_links").alias("partners"))
    reached = smallest_reachable(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = first.join(partners, F.col("first") == partners["id"], "left").drop("id") \
        .join(reached, F.col("first") == reached["id"], "left").select(
            *keys, (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"))
    unused = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return rows.where("usable").join(result, keys).select("vec_id", "n_links", "component_id") \
        .unionByName(unused).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding among those with its label."""
    return vector_links(read_table(spark, sf_dir, "embeddings"))
