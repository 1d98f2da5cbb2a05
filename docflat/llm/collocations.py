"""Collocations: word sequences that occur more often than their parts suggest.

Texts are cut into chunks, and every chunk becomes a sequence of symbols, at first its words.  Symbols
that are frequent in the whole corpus are numbered by frequency.  Neighbouring symbols are then counted
as pairs, and frequent pairs become the symbols of the next round: a pair of neighbouring words is a
phrase of two words, a pair of neighbouring two-word phrases one of three, and so on.

Within a chunk, pairs are counted by direct address.  As frequent symbols have low numbers, most pairs
fall into few square tiles of the table of all pairs; these are counted densely, the others sorted.
Chunks exchange only their distinct pairs with counts, never whole texts or single occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docflat.llm.small_sides import small_side
from docflat.session import read_table, work_dir

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: A phrase is dropped if a longer one holds it and has at least this share of its count, in percent.
HELD_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANG = "und"
#: Bytes of text per chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 8 << 20
#: Symbols along each side of a tile, and pairs from which a tile is counted densely.
TILE = 1024
DENSE_PAIRS = 1 << 16

_SPACE, _CUT = 0x20, 0xFF
#: A-Z become lower case, tabs spaces, and what ends a piece (``.,;:!?`` and line breaks) a byte that
#: no UTF-8 text holds.
_BYTES = bytes(_CUT if b in b".,;:!?\n\x0b\x0c\r" else _SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b
               for b in range(256))

#: One row holds the symbols of a chunk in order; the others, with ``symbol``, its distinct symbols.
_WORDS = pa.schema([("chunk", pa.int64()), ("symbols", pa.binary()), ("symbol", pa.int32()),
                    ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
_PAIRS = pa.schema([("chunk", pa.int64()), ("symbols", pa.binary()), ("symbol", pa.int32()),
                    ("first", pa.int64()), ("second", pa.int64()), ("n", pa.int64())])


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, the text each stands in, and whether its piece goes on before it."""
    letters = np.frombuffer(bytes([_CUT]).join(texts).translate(_BYTES), np.uint8)
    inside = (letters != _SPACE) & (letters != _CUT)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[inside])])
    cuts = np.concatenate([[0], np.cumsum(letters == _CUT)])[starts]
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return words, np.searchsorted(text_ends, starts, side="right"), np.diff(cuts, prepend=-1) == 0


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two equally long columns: first part, second part, count; and which of them
    stands at every position."""
    columns = int(second.max(initial=0)) // TILE + 1
    tile = first // TILE * columns + second // TILE
    numbers, sizes = np.unique(tile, return_counts=True)
    at, sparse = np.empty(len(first), np.int32), np.ones(len(first), bool)
    parts, known = [], 0
    for number in numbers[sizes >= DENSE_PAIRS].tolist():
        where = np.flatnonzero(tile == number)
        sparse[where] = False
        cell = first[where] % TILE * TILE + second[where] % TILE
        counts = np.bincount(cell, minlength=TILE * TILE)
        used = np.flatnonzero(counts)
        at[where] = (np.cumsum(counts > 0) + known - 1)[cell]
        parts.append((number // columns * TILE + used // TILE, number % columns * TILE + used % TILE, counts[used]))
        known += len(used)
    where = np.flatnonzero(sparse)
    where = where[np.lexsort((second[where], first[where]))]
    a, b = first[where], second[where]
    new = np.ones(len(where), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    begins = np.flatnonzero(new)
    at[where] = np.cumsum(new) + known - 1
    parts.append((a[begins], b[begins], np.diff(begins, append=len(where))))
    return *(np.concatenate(c) for c in zip(*parts)), at


def _rows(schema: pa.Schema, chunk: int, symbols: np.ndarray, *entries) -> pa.Table:
    """The rows of one chunk: its symbols in order, and its distinct ones with ``entries``."""
    n = len(entries[-1])
    order = pa.table({"chunk": pa.array([chunk], pa.int64()), "symbols": pa.array([symbols.tobytes()], pa.binary())})
    distinct = pa.table([np.full(n, chunk), pa.nulls(n, pa.binary()), np.arange(n, dtype=np.int32), *entries], schema)
    return pa.concat_tables([order, distinct], promote_options="default").select(schema.names)


def _cut_into_chunks(docs: DataFrame, path: str) -> None:
    """Write the texts as chunks whose symbols are words of a language."""
    def chunk(batches: list[pa.RecordBatch], number: int) -> pa.Table:
        table = pa.Table.from_batches(batches)
        lang = table["lang"].combine_chunks().dictionary_encode()
        texts = [text or b"" for text in table["text"].cast(pa.binary()).to_pylist()]
        words, text, goes_on = split_words(texts)
        words = words.dictionary_encode()
        langs, spelled, counts, at = count_pairs(lang.indices.to_numpy()[text].astype(np.int64),
                                                 words.indices.to_numpy().astype(np.int64))
        # A symbol of -1 keeps pieces apart.
        symbols = np.full(len(at) + np.count_nonzero(~goes_on), -1, np.int32)
        symbols[np.arange(len(at)) + np.cumsum(~goes_on)] = at
        return _rows(_WORDS, number, symbols, lang.dictionary.take(pa.array(langs)),
                     words.dictionary.take(pa.array(spelled)).cast(pa.binary()).cast(pa.string()), counts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            waiting.append(batch)
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                yield from chunk(waiting, number).to_batches()
                number, waiting, size = number + 1, [], 0
        if waiting:
            yield from chunk(waiting, number).to_batches()

    (docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), "text")
     .mapInArrow(run, from_arrow_schema(_WORDS)).write.parquet(path))


def _numbered(counts: DataFrame, folder: str) -> DataFrame:
    """Store ``counts`` with an ``id`` that numbers its rows by descending ``n``, without a global window."""
    spark, columns = counts.sparkSession, counts.columns
    counts.write.parquet(f"{folder}/counts")
    order = [F.desc("n"), *[c for c in columns if c != "n"]]
    (spark.read.parquet(f"{folder}/counts").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    rows = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.expr("shiftright(at, 33)"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    (rows.join(F.broadcast(starts), "part")
     .select((F.col("start") + F.expr(f"at & {(1 << 33) - 1}L")).alias("id"), *columns).write.parquet(f"{folder}/ids"))
    return spark.read.parquet(f"{folder}/ids")


def _pair_up(chunks: DataFrame, ids: DataFrame, path: str) -> None:
    """Number the symbols of every chunk by ``ids`` (chunk, symbol, id); neighbours become new symbols.

    Symbols without a number are too rare to be part of a frequent phrase, and keep their neighbours apart.
    """
    def run(chunk: pa.Table, known: pa.Table) -> pa.Table:
        symbols = np.frombuffer(chunk["symbols"][0].as_py(), np.int32)
        number = np.full(int(symbols.max(initial=-1)) + 2, -1, np.int64)  # the last one is for symbol -1
        number[known["symbol"].to_numpy()] = known["id"].to_numpy()
        numbers = number[symbols]
        paired = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
        *pairs, at = count_pairs(numbers[:-1][paired], numbers[1:][paired])
        new = np.full(len(paired), -1, np.int32)
        new[paired] = at
        return _rows(_PAIRS, chunk["chunk"][0].as_py(), new, *pairs)

    (chunks.select("chunk", "symbols").groupBy("chunk").cogroup(ids.groupBy("chunk"))
     .applyInArrow(run, from_arrow_schema(_PAIRS)).write.parquet(path))


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> list[DataFrame]:
    """Phrases of one word, of two words and so on that occur ``min_count`` times or more in a language.

    Each table has lang, phrase (words joined by spaces), last (its last word), id and n.  All words are
    counted for the first, which also holds rare ones, without an id.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "collocations")
    _cut_into_chunks(docs, f"{folder}/chunks-1")
    chunks = spark.read.parquet(f"{folder}/chunks-1").where("symbols is not null")
    symbols = spark.read.parquet(f"{folder}/chunks-1").where("symbol is not null")
    symbols.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words").select("lang", F.col("word").alias("phrase"), "n",
                                                         F.col("word").alias("last"))
    known = _numbered(words.where(F.col("n") >= min_count).select("lang", F.col("phrase").alias("word"), "n"),
                      f"{folder}/ids-1")
    tables = [words.where(F.col("n") < min_count).unionByName(
        known.select("id", "lang", F.col("word").alias("phrase"), "n", F.col("word").alias("last")),
        allowMissingColumns=True)]
    parts = ["lang", "word"]
    for size in range(2, max_words + 1):
        # Most symbols of the chunks are rare, so that they had better not be shuffled once more.
        frequent = small_side(known.select("id", *parts), 48)
        ids = symbols.join(frequent, parts).select("chunk", "symbol", "id")
        _pair_up(chunks, ids, f"{folder}/chunks-{size}")
        parts = ["first", "second"]
        chunks = spark.read.parquet(f"{folder}/chunks-{size}").where("symbols is not null")
        symbols = spark.read.parquet(f"{folder}/chunks-{size}").where("symbol is not null")
        known = _numbered(symbols.groupBy(*parts).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count),
                          f"{folder}/ids-{size}")
        shorter = tables[-1].where("id is not null")
        left = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
        right = shorter.select(F.col("id").alias("second"), "last")
        known.join(left, "first").join(right, "second").select(
            "id", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "n", "last") \
            .write.parquet(f"{folder}/phrases-{size}")
        tables.append(spark.read.parquet(f"{folder}/phrases-{size}"))
    return tables


def _part(words: str, start: str, length: str) -> str:
    return f"array_join(slice({words}, {start}, {length}), ' ')"


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of every language.

    ``docs`` has lang and text.  A-Z are lower-cased; ``.,;:!?`` and line breaks cut texts into pieces,
    spaces and tabs pieces into words.  A phrase of 2 to ``max_words`` words that occurs a >= ``min_count``
    times is scored at its worst cut into two parts that occur l and r times: ``2000000 * a / (l + r)``,
    rounded down.  A phrase is dropped if a longer one holds it and occurs at least 80 % as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  Equal scores are
    ordered by a, then by phrase.  Null text is empty, and null lang counts as ``und``.
    """
    tables = frequent_phrases(docs, max_words, min_count)
    totals = tables[0].groupBy("lang").agg(F.sum("n").alias("total"))
    counts = tables[0].where("id is not null").select("lang", "phrase", "n")
    for table in tables[1:]:
        counts = counts.unionByName(table.select("lang", "phrase", "n"))
    longer = tables[1].select("lang", "phrase", F.col("n").alias("a"), F.lit(2).alias("size"))
    for number, table in enumerate(tables[2:], 3):
        longer = longer.unionByName(table.select("lang", "phrase", F.col("n").alias("a"), F.lit(number).alias("size")))
    longer = longer.withColumn("words", F.split("phrase", " "))
    held = (longer.where("size > 2")
            .withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
            .withColumn("start", F.explode(F.expr("sequence(1, size - length + 1)")))
            .groupBy("lang", F.expr(_part("words", "start", "length")).alias("phrase"))
            .agg(F.max("a").alias("held")))
    cuts = longer.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "cut", F.expr(_part("words", "1", "cut")).alias("left"),
        F.expr(_part("words", "cut + 1", "size - cut")).alias("right"))
    exact = "cast({} as decimal(19, 0))"
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr(f"{exact.format('a')} * {SCORE_SCALE} div ({exact.format('l')} + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    kept = (scored.join(held, ["lang", "phrase"], "left")
            .where(F.expr(f"held is null or {exact.format('held')} * 100 < {exact.format('a')} * {HELD_PERCENT}")))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "worst.l", "worst.r",
                                            F.col("total").alias("n"), "worst.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
