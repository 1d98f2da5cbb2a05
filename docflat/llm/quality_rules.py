"""Quality rules: plain limits on word statistics, then robust multivariate outliers.

Per language and source (per language, or for the whole table, where these are too few documents),
the minimum-covariance-determinant estimate gives the centre and shape
of the bulk of the documents; a document far from it by Mahalanobis distance is rejected.  All
work is native: statistics within the row, estimates by grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.small_sides import small_side
from docflat.llm.text_stats import with_text_stats
from docflat.session import read_table, work_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group's documents that the estimate rests on.
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 4
#: Groups with fewer documents have no estimate of their own and use that of the next wider group.
MIN_GROUP = 50
#: Squared distance beyond which a document is an outlier.
MAX_DISTANCE = 60.0
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567

_DIMS = range(4)
#: Level 0 is a language and source, 1 a language, 2 the whole table.
_GROUP = ("_tier", "lang", "source")


def _vector() -> list[tuple[Column, float]]:
    """The transformed statistics, each with the least spread that counts as one unit."""
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        (F.log(n), 0.25),
        (F.log(chars / n), 0.05),
        (F.sqrt(F.col("n_symbols") / chars), 0.03),
        (F.sqrt(F.col("n_repeat_words") / n), 0.10),
    ]


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return ((left["_tier"] == right["__tier"]) & left["lang"].eqNullSafe(right["_lang"])
            & left["source"].eqNullSafe(right["_source"]))


def _attach(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    renamed = estimate.withColumnsRenamed({c: f"_{c}" for c in _GROUP})
    return stats.join(renamed, _same_group(stats, renamed), "left").drop(*[f"_{c}" for c in _GROUP])


def _factor(estimate: DataFrame) -> DataFrame:
    """Replace the covariances ``c_i_j`` by their Cholesky factor ``l_i_j``."""
    for i in _DIMS:
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimate = estimate.withColumn(f"l_{i}_{j}", value)
    return estimate.drop(*[f"c_{i}_{j}" for i in _DIMS for j in range(i + 1)])


def _with_distance(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance ``d2`` by forward substitution."""
    joined = _attach(stats, estimate)
    for i in _DIMS:
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return joined.withColumn("d2", sum(F.col(f"z_{i}") * F.col(f"z_{i}") for i in _DIMS)) \
        .select(*stats.columns, "d2")


def robust_shape(stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per level, language and source.

    ``stats`` has _tier, lang, source and the vector x_0 to x_3.  Starting from medians and median
    deviations, every concentration step takes the closest three quarters of a group and
    estimates centre and covariance from them, which never raises the determinant.  The result
    is scaled so that half of the group lies within the median chi-squared distance.  Groups
    under ``MIN_GROUP`` documents are left out.
    """
    spark, folder = stats.sparkSession, work_dir(stats.sparkSession, "robust-shape")
    floors = [floor for _, floor in _vector()]

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    medians = stored(stats.groupBy(*_GROUP).agg(
        F.count("*").alias("n"),
        *[F.percentile_approx(f"x_{i}", 0.5, 1000).alias(f"m_{i}") for i in _DIMS])
        .where(F.col("n") >= MIN_GROUP).drop("n"), "medians")
    spread = _attach(stats, medians).where("m_0 is not null").groupBy(*_GROUP).agg(
        *[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}")
          for i in _DIMS])
    start = _attach(medians, spread).select(
        *_GROUP, *[f"m_{i}" for i in _DIMS],
        *[F.greatest(F.col(f"s_{i}") * 1.4826, F.lit(floors[i])).alias(f"l_{i}_{j}")
          if i == j else F.lit(0.0).alias(f"l_{i}_{j}") for i in _DIMS for j in range(i + 1)])
    estimate = stored(start, "start")
    for step in range(CONCENTRATION_STEPS):
        near = _with_distance(stats, estimate).where("d2 is not null")
        limit = near.groupBy(*_GROUP).agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("limit"))
        core = _attach(near, stored(limit, f"limit-{step}")).where("d2 <= limit")
        moments = core.groupBy(*_GROUP).agg(
            *[F.avg(f"x_{i}").alias(f"m_{i}") for i in _DIMS],
            *[(F.covar_pop(f"x_{i}", f"x_{j}") + (floors[i] ** 2 if i == j else 0.0))
              .alias(f"c_{i}_{j}") for i in _DIMS for j in range(i + 1)])
        estimate = stored(_factor(moments), f"shape-{step}")
    scale = _with_distance(stats, estimate).where("d2 is not null").groupBy(*_GROUP).agg(
        F.greatest(F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return stored(_attach(estimate, scale), "scaled")


def _levels(stats: DataFrame) -> DataFrame:
    """The level at which each language and source (_lang, _source) is judged, and the levels
    ``_used`` whose estimates need its documents."""
    path = work_dir(stats.sparkSession, "quality-groups")
    stats.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.count_if(~F.col("base_failed")).alias("n")).write.parquet(path)
    groups = stats.sparkSession.read.parquet(path)
    small = F.col("n") < MIN_GROUP
    langs = groups.groupBy(F.col("_lang").alias("l")).agg(
        (F.sum("n") >= MIN_GROUP).alias("large"), F.max(small).alias("some_small"))
    whole = langs.agg(F.coalesce(F.max(~F.col("large")), F.lit(False)).alias("whole"))
    return groups.join(langs, F.col("_lang").eqNullSafe(F.col("l"))).crossJoin(F.broadcast(whole)).select(
        "_lang", "_source", F.when(~small, 0).when(F.col("large"), 1).otherwise(2).alias("_tier"),
        F.array_compact(F.array(F.when(~small, 0), F.when(F.col("large") & F.col("some_small"), 1),
                                F.when(F.col("whole"), 2))).alias("_used"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add text statistics, ``text_key``, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than half of its words
    lie in repeated three-word windows.  Documents that pass are compared with the robust shape
    of their language and source, of their language if that group is small, or of the whole table
    if the language is small too; beyond ``MAX_DISTANCE`` they are not kept.  ``distance`` is null
    where the base rules failed or the whole table is too small for an estimate.  Null language
    or source is a group of its own; null text has no words and fails.  Columns of ``docs`` with
    the added names are replaced; ``text_key``, a hash of id and text, stands for the text.
    """
    path = work_dir(docs.sparkSession, "quality-stats")
    missing = [F.lit(None).cast("string").alias(c) for c in _GROUP[1:] if c not in docs.columns]
    keyed = docs.select("*", *missing).withColumn("text_key", F.xxhash64("doc_id", "text"))
    stats = with_text_stats(keyed).drop("text", "base_failed", "kept",
                                                             "distance")
    stats = stats.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    stats.write.parquet(path)
    stats = docs.sparkSession.read.parquet(path)
    vector = stats.withColumns({f"x_{i}": F.when(~F.col("base_failed"), x)
                                for i, (x, _) in enumerate(_vector())})
    levels = _levels(stats)
    vector = vector.join(levels, vector["lang"].eqNullSafe(levels["_lang"])
                         & vector["source"].eqNullSafe(levels["_source"])).drop("_lang", "_source")
    xs = [f"x_{i}" for i in _DIMS]

    def grouped(level: str) -> list[Column]:
        """The group of a document at a level; wider groups have no source or language."""
        return [F.expr(f"if({level} < 2, lang, null)").alias("lang"),
                F.expr(f"if({level} < 1, source, null)").alias("source")]

    shape = robust_shape(vector.where("not base_failed")
                         .select("lang", "source", *xs, F.explode("_used").alias("at"))
                         .select(F.col("at").alias("_tier"), *grouped("at"), *xs))
    own = vector.withColumns({"_own_lang": F.col("lang"), "_own_source": F.col("source")}).drop("_used")
    own = own.select(*[c for c in own.columns if c not in ("lang", "source")], *grouped("_tier"))
    judged = _with_distance(own, shape.drop("scale"))
    judged = _attach(judged, shape.select(*_GROUP, "scale")).drop("lang", "source") \
        .withColumnsRenamed({"_own_lang": "lang", "_own_source": "source"})
    distance = F.col("d2") / F.col("scale")
    return judged.select(
        *stats.columns, distance.alias("distance"),
        (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their texts."""
    path = work_dir(docs.sparkSession, "quality-verdicts")
    judge_quality(docs).where("not kept").select(F.col("text_key").alias("_key")).write.parquet(path)
    rejected = small_side(docs.sparkSession.read.parquet(path), 16)
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text"))
            .join(rejected, "_key", "left_anti").select(docs.columns))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")
