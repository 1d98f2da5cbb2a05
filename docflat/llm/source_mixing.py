"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, and rates are then rounded into whole copies.  Per source, the rates
stay as close as possible (in relative entropy) to one copy per document while the words taken
meet the source's target.  The convex dual of that problem has one multiplier per source, which
distributed Newton steps find from the histograms of document sizes; the rates are then
exponential in the document's size, up to the largest number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflat.llm.small_sides import small_side
from docflat.llm.text_stats import words
from docflat.session import read_table, work_dir

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: About so many documents are rounded together; the error left is at most half the smallest one.
ROUNDED_TOGETHER = 20_000
#: Newton steps at most; about ten are usual.
MAX_STEPS = 60


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Words wanted from every source.

    Sources in code point order, null last, take ``weights`` in turn and share all words by
    weight.  A target stops at ``max_copies`` times the source's own words; what is above is
    shared again by weight.  In the end every target is the smaller of its stop and one common
    level times its weight, and that level is found from running sums over the sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("n_docs"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (order % len(weights) + 1).cast("int"))
    stop = F.col("source_size") * float(max_copies)
    sources = sources.withColumn("weight", weight).withColumn("fills_at", stop / F.col("weight"))
    everything = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    after = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(stop).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    level = F.when(level <= F.col("fills_at"), level)
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", "n_docs",
                    F.least(stop, F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def solve_multipliers(histogram: DataFrame, targets: DataFrame, max_copies: int, folder: str) -> DataFrame:
    """The multiplier m of every source at which its words taken meet its target.

    ``histogram`` has source, size (above 0) and n (documents of that size).  A document's rate is
    ``min(max_copies, exp(m * size))``.  Newton's method solves the dual for all sources at once: every step
    is one aggregation of the words taken and of their slope, and the solution stays between bounds that
    close in.  Steps compare logarithms, in which the words taken are almost linear in m.
    """
    def total(part: Column) -> Column:
        """A sum that doesn't depend on the order of the rows, so that reruns agree."""
        return F.sum(part.cast("decimal(38, 9)")).cast("double")

    spark, limit = histogram.sparkSession, math.log(max_copies)
    inf = F.lit(float("inf"))
    state = (histogram.groupBy("source").agg(F.max("size").cast("double").alias("longest"))
             .join(targets.select(F.col("source").alias("s"), "target", "source_size"), F.col("source").eqNullSafe(F.col("s")))
             .select("source", "target", F.lit(0.0).alias("m"), (-inf).alias("low"), inf.alias("high"),
                     (1 / F.col("longest")).alias("reach"),
                     F.when(F.col("target") >= max_copies * F.col("source_size"), inf)
                     .when(F.col("target") <= 0, -inf).alias("solved")))
    for step in range(MAX_STEPS):
        state.write.parquet(f"{folder}/step-{step}")
        state = spark.read.parquet(f"{folder}/step-{step}")
        if state.where("solved is null").isEmpty():
            break
        exponent = F.col("m") * F.col("size")
        words = F.col("n") * F.col("size") * F.exp(F.least(exponent, F.lit(limit)))
        sums = (histogram.withColumnRenamed("source", "s")
                .join(state.where("solved is null").select("source", "m"), F.col("s").eqNullSafe(F.col("source")))
                .groupBy("s").agg(total(words).alias("taken"),
                                  total(F.when(exponent < limit, words * F.col("size")).otherwise(0.0)).alias("slope")))
        gap = F.log(F.col("taken") / F.col("target"))
        low, high = F.when(gap < 0, F.col("m")).otherwise(F.col("low")), F.when(gap > 0, F.col("m")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("m") - gap * F.col("taken") / F.col("slope"))
        # Without a usable step, halve the bounds, or look twice as far where there is none yet.
        far = 2 * F.abs("m") + F.col("reach")
        halved = (F.greatest(F.col("low"), -far) + F.least(F.col("high"), far)) / 2
        other = F.when(F.col("high") == inf, far).when(F.col("low") == -inf, -far).otherwise(halved)
        state = (state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
                 .withColumns({"low": low, "high": high, "newton": newton, "gap": gap})
                 .select("source", "target",
                         F.when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                         .otherwise(other).alias("m"), "low", "high", "reach",
                         F.coalesce("solved", F.when(F.abs("gap") <= 1e-9, F.col("m"))).alias("solved")))
    return state.select("source", F.coalesce("solved", "m").alias("multiplier"))


def _rates(target: np.ndarray, size: np.ndarray, multiplier: np.ndarray,
           max_copies: int) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        exponent = np.where(size > 0, multiplier * size, 0.0)
    return np.where(size > 0, np.exp(np.minimum(exponent, np.log(max_copies))), 1.0)


def round_copies(weight: np.ndarray, rate: np.ndarray, max_copies: int) -> np.ndarray:
    """Whole copies whose total weight follows that of the rates.

    From the largest to the smallest, each item's copies also make up for what was rounded
    before, so the total misses by at most about half the smallest weight.
    """
    copies, missing = np.zeros(len(weight), dtype=np.int64), 0.0
    for i, (w, r) in enumerate(zip(weight.tolist(), rate.tolist())):
        want = r * w + missing
        copies[i] = n = min(max_copies, max(0, round(want / w))) if w else round(r)
        missing = want - n * w if w else missing
    return copies


def allocate_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                    max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns the columns of ``docs`` without ``text``, with ``text_key`` (a hash of id, source and
    text), size (words), source_size, target, rate, copies and taken (words, repeats counted).
    Rows that agree in id, source and text get the same number of copies.  Null text has no words;
    a document without words is taken once and counts nothing.  Null is a source of its own.
    Columns with the added names are replaced.  The result depends on the rows alone, not on
    their order or partitioning.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "source-mixing")
    sized = docs.withColumns({
        "size": F.size(words(F.coalesce("text", F.lit("")))).cast("long"),
        "text_key": F.xxhash64("doc_id", "source", "text")})
    sized.drop("text", "source_size", "target", "rate", "copies", "taken") \
        .write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes, weights, max_copies).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    histogram = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    histogram.write.parquet(f"{folder}/histogram")
    solve_multipliers(spark.read.parquet(f"{folder}/histogram"), targets, max_copies, f"{folder}/newton") \
        .write.parquet(f"{folder}/multipliers")
    multipliers = spark.read.parquet(f"{folder}/multipliers").withColumnRenamed("source", "s")
    plan = targets.join(multipliers, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(weight=group["size"] * group["n"])
        group = group.sort_values(["weight", "text_key"], ascending=[False, True])
        size = group["size"].to_numpy(float)
        rate = _rates(group["target"].to_numpy(), size, group["multiplier"].to_numpy(float),
                      max_copies)
        copies = round_copies(group["weight"].to_numpy(float), rate, max_copies)
        return group[["text_key", "size"]].assign(rate=rate, copies=copies)

    items = sizes.groupBy("source", "text_key", "size").agg(F.count("*").alias("n"))
    items = items.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    part = F.pmod(F.xxhash64("text_key"), F.expr(f"n_docs div {ROUNDED_TOGETHER} + 1"))
    copies = (items.fillna(0.0, ["multiplier"]).withColumn("part", part)
              .groupBy("source", "part")
              .applyInPandas(rounded, "text_key long, size long, rate double, copies long"))
    copies.write.parquet(f"{folder}/copies")
    return (sizes.join(spark.read.parquet(f"{folder}/copies"), ["text_key", "size"])
            .join(targets.drop("n_docs").withColumnRenamed("source", "s"),
                  F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("taken", F.col("size") * F.col("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`allocate_copies` says."""
    path = work_dir(docs.sparkSession, "source-mix")
    allocate_copies(docs, weights, max_copies).select(
        F.col("text_key").alias("_key"), F.col("copies").alias("_copies")).distinct() \
        .write.parquet(path)
    copies = small_side(docs.sparkSession.read.parquet(path), 24)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    return (keyed.join(copies, "_key")
            .withColumn("_copy", F.explode(F.expr("array_repeat(1, cast(_copies as int))")))
            .select(docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, source target and words taken for every document of the mix."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return allocate_copies(docs).select("doc_id", "source", "size", "source_size", "target",
                                        "rate", "copies", "taken")
