"""Exact set membership without a join: a cascade of Bloom filters over a known key universe.

The first filter holds the listed keys.  Unlisted keys of the universe that it lets through go
into a second filter, listed keys that the second lets through into a third, and so on until a
level lets nothing wrong through.  For every key of the universe the answer is then exact.
All levels are built and probed with native expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.session import work_dir

BITS_PER_KEY = 12
PROBES = 4


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def _write_level(keys: DataFrame, level: int, bits: int, path: str) -> None:
    """Write one row that holds the filter of ``keys`` as an array of 64-bit words."""
    words = (keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("p"))
             .groupBy(F.expr("p div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))").alias("bits")))
    every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"))
    (every.join(words, "word", "left")
     .select(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
     .agg(F.sort_array(F.collect_list("w")).alias("w"))
     .select(F.col("w.bits").alias("words")).write.parquet(path))


class BloomCascade:
    """Membership test for the keys of one universe.

    ``universe`` has the columns ``key`` (distinct, not null) and ``listed``.  The filters are
    written below the session's shared checkpoint folder.  Their size follows the number of
    listed keys that occur in the universe: 12 bits each; every task holds them in memory.
    """

    def __init__(self, universe: DataFrame) -> None:
        spark = universe.sparkSession
        folder = work_dir(spark, "bloom-cascade")
        self.levels: list[tuple[DataFrame, int]] = []
        inside = universe.where("listed").select("key")
        outside = universe.where("not listed").select("key")
        while n := inside.count():
            level, bits = len(self.levels), -(-n * BITS_PER_KEY // 64) * 64
            path = f"{folder}/level={level}"
            _write_level(inside, level, bits, path)
            self.levels.append((spark.read.parquet(path), bits))
            inside, outside = self._passing(outside, level), inside

    def _words(self, level: int) -> Column:
        return self.levels[level][0].select("words").scalar()

    def _hit(self, key: Column, words: Column, level: int) -> Column:
        tests = [F.getbit(words[F.floor(p / 64).cast("int")], (p % 64).cast("int")) == 1
                 for p in _positions(key, level, self.levels[level][1])]
        return reduce(Column.__and__, tests)

    def _passing(self, keys: DataFrame, level: int) -> DataFrame:
        return (keys.withColumn("_words", self._words(level))
                .where(self._hit(F.col("key"), F.col("_words"), level)).select("key"))

    def with_filters(self, df: DataFrame, name: str) -> DataFrame:
        """Add the filters as columns ``name_<level>``, which :meth:`contains` reads."""
        return df.withColumns({f"{name}_{i}": self._words(i) for i in range(len(self.levels))})

    def contains(self, key: Column, name: str) -> Column:
        """Whether ``key``, a key of the universe, is listed.  A null key is not."""
        inside = F.lit(False)
        for level in reversed(range(len(self.levels))):
            inside = self._hit(key, F.col(f"{name}_{level}"), level) & ~inside
        return key.isNotNull() & inside
