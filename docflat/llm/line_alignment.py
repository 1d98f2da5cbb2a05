"""Line deduplication by pairwise alignment.

Five or more words, in one line or in a run of shorter ones, are rare enough to show that two
documents overlap.  Every later document that holds such a run is aligned, by patience diff over
line hashes, with the first document that holds it.  The aligned common blocks are deleted from the
later document, and so are common runs that are repeated or stand in another order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.llm.arrow_columns import add_arrow_columns
from docflat.llm.small_sides import small_side
from docflat.llm.text_stats import words
from docflat.session import read_table, work_dir

#: Words that make a run of lines rare, and the least words of a block that is deleted.
MIN_WORDS = 5


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` (in order of the first number) with rising second."""
    tops: list[int] = []
    last: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        back[k] = last[at - 1] if at else -1
        tops[at:at + 1] = [j]
        last[at:at + 1] = [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = back[k]
    return chain[::-1]


def patience_matches(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Matched positions of two lists of line hashes, rising in both.

    Equal lines at the ends match; between them, lines that occur once on either side are
    matched along their longest common order, and the gaps are treated the same way.
    """
    todo = [(0, len(a), 0, len(b))]
    while todo:
        lo, hi, start, end = todo.pop()
        while lo < hi and start < end and a[lo] == b[start]:
            yield lo, start
            lo, start = lo + 1, start + 1
        while lo < hi and start < end and a[hi - 1] == b[end - 1]:
            hi, end = hi - 1, end - 1
            yield hi, end
        once_a, once_b = Counter(a[lo:hi]), Counter(b[start:end])
        at = {h: j for j, h in enumerate(b[start:end], start) if once_b[h] == 1}
        anchors = _increasing([(i, at[h]) for i, h in enumerate(a[lo:hi], lo)
                               if once_a[h] == 1 and h in at])
        for i, j in anchors:
            yield i, j
            todo.append((lo, i, start, j))
            lo, start = i + 1, j + 1
        if anchors:
            todo.append((lo, hi, start, end))


def shortest_runs(lines: list[int], sizes: list[int], min_words: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the shortest runs of ``min_words`` words from and up to every line.

    Together these runs cover every longer run, so two lists share a block of enough words
    exactly where they share one of them.
    """
    hashes = np.array(lines, np.int64).view(np.uint64)
    total = np.append(0, np.cumsum(sizes, dtype=np.int64))
    min_words, every = max(min_words, 1), np.arange(len(lines))
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    runs = np.unique(np.concatenate([
        np.stack([every, ends], 1)[ends <= len(lines)],
        np.stack([starts, every + 1], 1)[starts >= 0]]), axis=0)
    starts, ends = runs.T
    keys = np.zeros(len(runs), np.uint64)
    for k in range((ends - starts).max(initial=0)):
        inside = starts + k < ends
        mixed = (keys[inside] ^ hashes[starts[inside] + k]) * np.uint64(0x9E3779B97F4A7C15)
        keys[inside] = mixed ^ (mixed >> np.uint64(29))
    return keys.view(np.int64), starts, ends


def common_lines(a: list[int], b: list[int], a_words: list[int], b_words: list[int],
                 min_words: int) -> list[int]:
    """Positions in ``b`` of all blocks of at least ``min_words`` words that ``a`` holds too."""
    found: set[int] = set()
    block: list[int] = []
    before = (-2, -2)
    for i, j in [*sorted(patience_matches(a, b)), (-9, -9)]:
        if (i - 1, j - 1) != before:
            if sum(b_words[k] for k in block) >= min_words:
                found.update(block)
            block = []
        block.append(j)
        before = (i, j)
    if len(found) < len(b):
        # An alignment rises in both lists: it passes over blocks that are repeated or moved.
        keys, starts, ends = shortest_runs(b, b_words, min_words)
        shared = np.isin(keys, shortest_runs(a, a_words, min_words)[0])
        for start, end in zip(starts[shared].tolist(), ends[shared].tolist()):
            found.update(range(start, end))
    return sorted(found)


def remove_common_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from every document the line blocks that an earlier document holds too.

    Earlier means a smaller ``doc_id``; blocks are judged on the input, not on what is left.
    Lines are compared by a hash of their words, so spacing doesn't count.  ``text`` is replaced,
    and ``n_lines`` and ``n_removed`` are added (lines with a word); columns with these names are
    replaced.  Each run of lines leads to one partner only, its first holder, so the number of
    alignments never exceeds twice the number of lines, however many documents share one.  Documents with null id
    or null text come back unchanged; rows that repeat an id are not compared with each other.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "line-alignment")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), words)
    full = F.filter(lines, lambda w: F.size(w) > 0)
    keyed.where("doc_id is not null and text is not null").select(
        "_key", "doc_id", F.transform(full, lambda w: F.xxhash64(w)).alias("lines"),
        F.transform(full, F.size).alias("sizes")) \
        .write.parquet(f"{folder}/lines")
    held = spark.read.parquet(f"{folder}/lines")

    def runs(batch: pa.RecordBatch) -> list[list]:
        rows = zip(batch.column("lines").to_pylist(), batch.column("sizes").to_pylist())
        return [[np.unique(shortest_runs(lines, sizes, min_words)[0]) for lines, sizes in rows]]

    add_arrow_columns(held, T.StructType().add("runs", T.ArrayType(T.LongType())), runs) \
        .select("_key", "doc_id", F.explode("runs").alias("run")).write.parquet(f"{folder}/runs")
    each = spark.read.parquet(f"{folder}/runs")
    first = each.groupBy("run").agg(F.min_by(F.struct("doc_id", "_key"), F.struct("doc_id", "_key"))
                                     .alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = each.join(first.select("run", "first"), "run").where("doc_id > first.doc_id") \
        .select("_key", F.col("first._key").alias("first_key")).distinct()
    once = held.dropDuplicates(["_key"])
    both = pairs.join(once.select("_key", "lines", "sizes"), "_key").join(
        once.select(F.col("_key").alias("first_key"), F.col("lines").alias("first_lines"),
                    F.col("sizes").alias("first_sizes")),
        "first_key").drop("first_key")

    def align(batch: pa.RecordBatch) -> list[list]:
        rows = zip(*(batch.column(c).to_pylist()
                     for c in ("first_lines", "lines", "first_sizes", "sizes")))
        return [[common_lines(*row, min_words) for row in rows]]

    found = add_arrow_columns(both, T.StructType().add("removed", T.ArrayType(T.IntegerType())), align)
    found.where(F.size("removed") > 0).select("_key", F.explode("removed").alias("at")) \
        .groupBy("_key").agg(F.collect_set("at").alias("_removed")).write.parquet(f"{folder}/removed")
    removed = small_side(spark.read.parquet(f"{folder}/removed"), F.size("_removed") * 4 + 32)

    def cut(batch: pa.RecordBatch) -> list[list]:
        texts, n_lines, n_removed = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("_removed").to_pylist()):
            kept, position, gone = [], -1, set(gone or ())
            for line in (text or "").split("\n"):
                full = bool(line.strip(" \t\x0b\x0c\r"))
                position += full
                if not (full and position in gone):
                    kept.append(line)
            texts.append("\n".join(kept) if gone else text)
            n_lines.append(position + 1)
            n_removed.append(len(gone))
        return [texts, n_lines, n_removed]

    added = T.StructType().add("text", "string").add("n_lines", "long").add("n_removed", "long")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return add_arrow_columns(keyed.join(removed, "_key", "left"), added, cut) \
        .select(*kept, "n_lines", "n_removed")


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the line blocks of earlier documents, with line counts."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_common_lines(docs)
