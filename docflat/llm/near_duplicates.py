"""Near-duplicate texts by weighted minhash.

Texts are sets of five-word shingles weighted by TF-IDF.  Improved consistent weighted sampling
draws samples on which two texts agree with a probability equal to their weighted Jaccard
similarity; bands of samples bring candidates together, and the similarity itself is then
computed from the shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.llm.arrow_columns import add_arrow_columns
from docflat.llm.components import smallest_reachable
from docflat.llm.small_sides import small_side
from docflat.llm.text_stats import words
from docflat.session import read_table, work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
#: Document frequencies are kept by shingle hash in a table of this fixed size.
SLOTS, BLOCK = 1 << 18, 1 << 12
#: Shingles in fewer than a third of the documents weigh the same, so the size of a group of
#: copies doesn't lower the similarity within it; only text found almost everywhere counts less.
COMMON_SHARE = 1 / 3
#: Shingle bytes of the texts in one block; two blocks are compared at a time.
BLOCK_BYTES = 2 << 20
_PUNCTUATION = ".,;:!?\"'()[]{}<>|/\\-_*#=+~`^%&@$"


def _word_hashes(text: Column) -> Column:
    """Hashes of the words, in lower case and without ASCII punctuation."""
    return F.transform(words(F.translate(F.lower(text), _PUNCTUATION, "")), lambda w: F.xxhash64(w))


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 32-bit hashes of all runs of ``size`` words, repeats included; a shorter text is one
    shingle, an empty one none."""
    size = min(size, len(hashes))
    if not size:
        return np.empty(0, np.uint32)
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i].view(np.uint64)) \
            * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.sort((mixed >> np.uint64(32)).astype(np.uint32))


def _word_lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy(zero_copy_only=False)
    ends = column.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield values[start:end]


def shingle_weights(texts: DataFrame, n_docs: int) -> np.ndarray:
    """Clipped inverse document frequency of every slot of shingle hashes, between 0 and 1.

    ``texts`` has the column ``words`` of word hashes.  Every task counts into one fixed table,
    whose blocks are then added up in two steps, so no task sees more than a bounded share.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for hashes in _word_lists(batch.column("words")):
                slots = np.unique(shingles(hashes) % SLOTS)
                table[slots] += 1
        yield pa.RecordBatch.from_pydict({
            "block": list(range(SLOTS // BLOCK)),
            "part": [int(table.sum() % 64)] * (SLOTS // BLOCK),
            "counts": [b.tobytes() for b in table.reshape(-1, BLOCK)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.int64)
        for counts in group["counts"]:
            total += np.frombuffer(counts, np.int64)
        return group.head(1).assign(counts=[total.tobytes()])

    kind = "block long, part long, counts binary"
    summed = texts.select("words").mapInArrow(count, kind).groupBy("block", "part") \
        .applyInPandas(add, kind).groupBy("block").applyInPandas(add, kind)
    table = np.zeros(SLOTS)
    for row in summed.collect():
        table[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.counts, np.int64)
    idf = np.log(max(n_docs, 1) / np.maximum(table, 1))
    return np.clip(idf / np.log(1 / COMMON_SHARE), 0.01, 1.0).astype(np.float32)


@lru_cache(maxsize=1)
def _random_tables(samples: int) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(20)
    gamma = rng.gamma(2.0, 1.0, (2, 1 << 16)).astype(np.float32)
    factors = rng.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
    return np.maximum(gamma[0], np.float32(1e-3)), np.log(gamma[1]), factors[:, None]


def weighted_samples(items: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted sampling: one 64-bit hash per sample.

    For two weighted sets, the chance that a sample agrees is their weighted Jaccard similarity.
    """
    spread, log_c, factors = _random_tables(samples)
    best = np.full(samples, np.inf, np.float32)
    chosen = np.zeros(samples, np.uint64)
    every = np.arange(samples)
    for at in range(0, len(items), 2048):
        part = items[at:at + 2048].astype(np.uint64) + np.uint64(1)
        mixed = part * factors
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        r = spread[mixed >> np.uint64(48)]
        beta = (mixed & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2 ** -16)
        t = np.floor(np.log(weights[at:at + 2048]) / r + beta)
        log_a = log_c[(mixed >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (t - beta + 1)
        low = log_a.argmin(axis=1)
        value = log_a[every, low]
        hashed = part[low] * np.uint64(0x9E3779B97F4A7C15) \
            + t[every, low].astype(np.int64).view(np.uint64)
        chosen = np.where(value < best, hashed, chosen)
        best = np.minimum(best, value)
    return chosen


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of samples."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * np.uint64(0xC2B2AE3D27D4EB4F)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def weighted_jaccard(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Similarity of two sorted shingle lists whose repeats are term frequencies."""
    (ua, na), (ub, nb) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, ia, ib = np.intersect1d(ua, ub, assume_unique=True, return_indices=True)
    shared = float(np.minimum(na[ia], nb[ib]) @ idf[ua[ia] % SLOTS])
    total = float(na @ idf[ua % SLOTS]) + float(nb @ idf[ub % SLOTS])
    return shared / (total - shared) if total > shared else 1.0


def _verified(pairs: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity."""
    def compare(batch: pa.RecordBatch) -> list[list]:
        rows = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
        return [[weighted_jaccard(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32),
                                  idf.value) for x, y in rows]]

    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b") \
        .join(texts.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    return add_arrow_columns(both, T.StructType().add("similarity", "double"), compare) \
        .where(F.col("similarity") >= similarity).select("a", "b")


def block_links(texts: list[np.ndarray], first: np.ndarray, label: np.ndarray, idf: np.ndarray,
                similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all texts which the similarity connects, as positions in ``texts``.

    Every text in ``first`` is compared with all others; texts with the same ``label`` are joined
    already.  The similarity is that of :func:`weighted_jaccard`.
    """
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    flat = np.concatenate(texts).astype(np.uint64)
    weight = idf[flat % SLOTS].astype(np.float64)
    total = np.bincount(row, weight, len(texts))
    # The k-th repeat of a shingle is an item of its own, so that shared repeats count.
    place = np.arange(len(flat))
    new = np.append(True, (flat[1:] != flat[:-1]) | (row[1:] != row[:-1]))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    _, item, count = np.unique(flat << np.uint64(32) | repeat.astype(np.uint64),
                               return_inverse=True, return_counts=True)
    common = count[item] > 1
    row, item, weight = row[common], item[common], weight[common]
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    mine, label = np.zeros(len(count)), label.copy()
    for x in first.tolist():
        own = slice(ends[x], ends[x + 1])
        mine[item[own]] = weight[own]
        shared = np.bincount(row, mine[item], len(texts))
        mine[item[own]] = 0
        near = np.flatnonzero((shared >= similarity * (total + total[x] - shared))
                              & (label != label[x]))
        joined, at = np.unique(label[near], return_index=True)
        yield from ((x, y) for y in near[at].tolist())
        label[np.isin(label, joined)] = label[x]


def _links_within_bands(judged: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """Links (a, b) among the texts of each band.

    ``judged`` has the columns band, id, bytes and hit; texts with a hit are linked to the same
    text, so only pairs with at least one other text are compared.  A band's texts are dealt to
    blocks of bounded size, and every two blocks meet in a group of their own.
    """
    def blocks(hit: str) -> Column:
        return F.ceil(F.sum(F.when(F.expr(hit), F.col("bytes") + 256)) / BLOCK_BYTES).cast("int")

    # Bands with the same texts need to be looked at once.
    bands = judged.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("same"),
        blocks("not hit").alias("free"), F.coalesce(blocks("hit"), F.lit(0)).alias("joined")) \
        .where("n > 1 and free > 0").dropDuplicates(["n", "same"]).drop("n", "same")
    dealt = judged.join(bands, "band").withColumn("block", F.expr(
        "if(hit, free + pmod(xxhash64(id), joined), pmod(xxhash64(id), free))").cast("int"))
    placed = dealt.withColumn("other", F.explode(F.expr(
        "sequence(0, if(hit, free, free + joined) - 1)"))).select(
            "band", "id", "hit", "block", F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        ids, hit = group["id"].to_numpy(), group["hit"].to_numpy()
        first = np.flatnonzero(group["block"].to_numpy() == group["i"][0].as_py())
        label = np.where(hit, len(ids), np.arange(len(ids)))
        shingled = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["shingles"]]
        links = np.array([*block_links(shingled, first, label, idf.value, similarity)], np.int64)
        a, b = links.reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return placed.join(texts, "id").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every document: ``doc_id``, ``class_id`` and ``kept``.

    Two texts are linked if the weighted Jaccard similarity of their five-word shingles reaches
    ``similarity``; a class is what links connect, named by its smallest id, and that document is
    ``kept``.  Case, spacing and ASCII punctuation don't count.  Texts with the same words are
    compared once.  Within a band, texts are first compared with the one that shares most bands
    with others, so a large group of copies costs comparisons in proportion to its size; then
    every text without a link to that one is compared with all others of the band.

    One row comes back per row of ``docs``.  Null, empty and wordless texts are classes of their
    own.  Rows that repeat an id belong to one class.  Rows with a null id have a null class and
    are kept.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    hashed = docs.select(F.col("doc_id").cast("long").alias("id"),
                         _word_hashes(F.coalesce("text", F.lit(""))).alias("words"))
    idf = spark.sparkContext.broadcast(shingle_weights(hashed, docs.count()))

    def sketch(batch: pa.RecordBatch) -> list[list]:
        bands, packed = [], []
        for hashes in _word_lists(batch.column("words")):
            found = shingles(hashes)
            packed.append(found.tobytes())
            items, counts = np.unique(found, return_counts=True)
            weights = counts.astype(np.float32) * idf.value[items % SLOTS]
            bands.append(band_keys(weighted_samples(items, weights, BANDS * ROWS))
                         if len(items) else [])
        return [bands, packed]

    added = T.StructType().add("bands", T.ArrayType(T.LongType())).add("shingles", T.BinaryType())
    keyed = hashed.withColumns({"k1": F.xxhash64("words"), "k2": F.xxhash64(F.lit(1), "words")})
    texts = stored(add_arrow_columns(keyed, added, sketch).drop("words"), "texts")
    worded = texts.where("id is not null and size(bands) > 0")
    first = stored(worded.groupBy("k1", "k2").agg(F.min("id").alias("first")), "first")
    same = worded.select("id", "k1", "k2").join(first, ["k1", "k2"]).where("id <> first") \
        .select(F.col("first").alias("a"), F.col("id").alias("b"))
    distinct = worded.join(first.withColumnRenamed("first", "id"), ["id", "k1", "k2"], "left_semi")
    member = distinct.select("id", F.length("shingles").alias("bytes"),
                             F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    member = stored(member.join(shared, "band"), "members")
    involved = stored(member.groupBy("id").agg(F.sum("n").alias("degree")), "involved")
    compared = stored(texts.select("id", "shingles")
                      .join(small_side(involved.select("id"), 16), "id", "left_semi")
                      .dropDuplicates(["id"]), "compared")
    hubs = member.join(involved, "id").groupBy("band").agg(
        F.max(F.struct("degree", (-F.col("id")).alias("i"))).alias("top")) \
        .select("band", (-F.col("top.i")).alias("a"))
    tried = stored(member.join(hubs, "band").where("id <> a").select("band", "a", "id", "bytes"),
                   "tried")
    pairs = tried.select("a", F.col("id").alias("b")).distinct()
    found = stored(_verified(pairs, compared, idf, similarity), "hub-links")
    judged = stored(tried.join(found.select("a", F.col("b").alias("id"), F.lit(True).alias("hit")),
                               ["a", "id"], "left")
                    .select("band", "id", "bytes", F.coalesce("hit", F.lit(False)).alias("hit")),
                    "judged")
    within = stored(_links_within_bands(judged, compared, idf, similarity), "band-links")
    edges = same.unionByName(found).unionByName(within)
    classes = smallest_reachable(edges)
    return texts.select("id").join(classes, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per class of near-duplicates; all rows with a null id stay."""
    path = work_dir(docs.sparkSession, "near-duplicate-classes")
    near_duplicate_classes(docs).write.parquet(path)
    classes = docs.sparkSession.read.parquet(path)
    rejected = small_side(classes.where("not kept").select("doc_id"), 16)
    left = docs.join(rejected, "doc_id", "left_anti")
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if not repeated.isEmpty():
        left = left.join(repeated, "doc_id", "left_anti").unionByName(
            left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return left.select(docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
