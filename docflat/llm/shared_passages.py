"""Suffix-based removal of passages that an earlier document holds.

A byte is removed if it lies in a 50-byte string that also starts in a document with a smaller id.
Sorting the suffixes of all positions would move every text about fifty times, so suffixes are
taken at anchors only: every 50-byte string picks the 24 bytes in it with the smallest hash, and
equal strings pick the same.  Anchors found in one document only drop out.  The strings around the
rest are sorted in every task, exchanged as front-coded runs and merged.  Their common prefixes
tell which strings are equal and which only share their anchor.  If a crowd of documents
holds an anchor, only the different strings around it are merged, and its holders look them up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.llm.arrow_columns import SLICE_ROWS, add_arrow_columns
from docflat.llm.small_sides import small_side
from docflat.llm.suffix_merge import common_prefix, front_code, front_decode, merge_runs
from docflat.session import read_table, work_dir

LENGTH = 50
ANCHOR = 24
#: Anchors that may be shared are looked up in a table of up to this number of 2-bit slots (64 MB).  A
#: wrong hit only means that a string is sorted in vain.
MAX_SLOTS = 1 << 28
#: Strings sorted at once in a task, and wanted per merge.
RUN_ITEMS, MERGE_ITEMS = 200_000, 200_000
#: The strings around an anchor that more documents hold are spread over all merges.
CROWD = 10_000
#: Texts are hashed together up to this many bytes, so that the hashes stay in the processor's cache.
HASHED_BYTES = 1 << 16
#: Up to so many different strings around one anchor are compared with each other, more by their windows.
COMPARED = 8


def filter_slots(shared: int) -> int:
    """Slots for so many shared anchors: at most an eighth of them are taken while the limit allows it."""
    return min(1 << max(8 * shared, 1 << 16).bit_length(), MAX_SLOTS)


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of all 50-byte strings of every text: position, hash, and the first and last start of
    the strings that pick it.  Short texts are hashed together."""
    waiting: list[bytes] = []
    for number, text in enumerate(texts, 1):
        waiting.append(text)
        if number == len(texts) or sum(map(len, waiting)) >= HASHED_BYTES:
            yield from _anchors(waiting)
            waiting = []


def _anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    data = b"".join(texts)
    if len(data) < LENGTH:
        yield from [(np.empty(0, np.int64),) * 4] * len(texts)
        return
    h = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    parts = {}
    for size in (1, 2, 4, 8):
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + h[size:]
        parts[2 * size] = h
    h = parts[16][:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + parts[8][16:]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    for size in (1, 2, 4, 8, LENGTH - ANCHOR + 1 - 16):
        low = np.minimum(low[:-size], low[size:])
    picked = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # The strings that start in a text from ``stops`` on reach into the next one, and count for none.
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    stops = starts + np.maximum(sizes - LENGTH + 1, 0)
    new = np.ones(len(picked), bool)
    new[1:] = picked[1:] != picked[:-1]
    for edges in (starts, stops):
        new[edges[edges < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(picked)) - 1
    at, hashes = picked[first], h[picked[first]].view(np.int64)
    for start, lo, hi in zip(starts.tolist(), *(np.searchsorted(first, x).tolist() for x in (starts, stops))):
        yield at[lo:hi] - start, hashes[lo:hi], first[lo:hi] - start, last[lo:hi] - start


def covered(strings: dict[tuple[bytes, int], list[tuple[int, int, int]]]) -> Iterator[tuple[int, int, int]]:
    """Covered byte ranges (text key, start, end) among different strings around one anchor.

    A string begins at the anchor and ends with the given number of bytes that stand before it.  It
    comes with its holders: document, text key and start of the string there.
    """
    if len(strings) == 1:
        (string, _), holders = next(iter(strings.items()))
        if len(holders) > 1:
            least = min(holders)[0]
            for doc, key, start in holders:
                if least < doc:
                    yield key, start, start + len(string)
        return
    if len({doc for holders in strings.values() for doc, _, _ in holders}) == 1:
        return
    least = {string: min(holders)[0] for string, holders in strings.items()}
    if len(strings) <= COMPARED:
        # Equal 50 bytes pick the same anchor, so two strings agree in one stretch around it.
        sides = [(string[:len(string) - before], string[len(string) - before:], least[string, before], holders)
                 for (string, before), holders in strings.items()]
        for after, before, earliest, holders in sides:
            ranges = [(0, len(before) + len(after), earliest)]
            for other_after, other_before, other, _ in sides:
                if other_after is not after or other_before is not before:
                    right = common_prefix(after, other_after)
                    left = common_prefix(before[::-1], other_before[::-1]) if right >= ANCHOR else 0
                    if left + right >= LENGTH:
                        ranges.append((len(before) - left, len(before) + right, other))
            for doc, key, start in holders:
                for lo, hi, earliest in ranges:
                    if earliest < doc:
                        yield key, start + lo, start + hi
        return
    first: dict[bytes, int] = {}
    plain = {(string, before): string[len(string) - before:] + string[:len(string) - before]
             for string, before in strings}
    for string, doc in least.items():
        for at in range(len(plain[string]) - LENGTH + 1):
            window = plain[string][at:at + LENGTH]
            if doc < first.get(window, doc + 1):
                first[window] = doc
    for string, holders in strings.items():
        ranges = []
        for at in range(len(plain[string]) - LENGTH + 1):
            doc = first[plain[string][at:at + LENGTH]]
            start = ranges.pop()[0] if ranges and ranges[-1][2] == doc else at
            ranges.append((start, at + LENGTH, doc))
        for doc, key, start in holders:
            for lo, hi, earliest in ranges:
                if earliest < doc:
                    yield key, start + lo, start + hi


def _passages(docs: DataFrame, folder: str) -> DataFrame:
    """Ranges of ``_data`` to remove, as arrays of starts and ends per ``_key``."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def hashes(batch: pa.RecordBatch) -> list[list]:
        return [[np.unique(h) for _, h, _, _ in anchors(batch["_data"].to_pylist())]]

    listed = add_arrow_columns(docs.select("_key", "_data"), T.StructType().add(
        "hashes", T.ArrayType(T.LongType())), hashes).select(F.explode("hashes").alias("h"))
    shared = stored(listed.groupBy("h").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    different, held_by, most = shared.agg(F.count("*"), F.sum("n"), F.max("n")).first()
    merges, any_crowd, slots = (held_by or 0) // MERGE_ITEMS + 1, (most or 0) > CROWD, filter_slots(different)
    # Bit 0 of a slot: several documents hold the anchor; bit 1: a crowd does.
    found = shared.select("n", F.expr(f"pmod(h, {slots})").alias("slot")).groupBy(
        F.expr("slot div 32").alias("word")).agg(F.expr(
            f"bit_or(shiftleft(if(n > {CROWD}, 3L, 1L), cast(slot % 32 * 2 as int)))").alias("bits")).toArrow()
    table = np.zeros(slots // 32, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    known = spark.sparkContext.broadcast(table)

    def shared_anchors(texts: list[bytes], least: int = 1) -> Iterator[Iterator[tuple[int, int, int, int, bool]]]:
        """Position, first byte and end of the strings around it, merge, and whether a crowd holds
        it, of every anchor in each text whose slot is at least ``least``."""
        for at, h, first, last in anchors(texts):
            slot = h & (slots - 1)
            state = known.value[slot >> 5] >> ((slot & 31) * 2) & 3
            hit = np.flatnonzero(state >= least)
            yield zip(at[hit].tolist(), first[hit].tolist(), (last[hit] + LENGTH).tolist(),
                      (h[hit] % merges).tolist(), (state[hit] == 3).tolist())

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[int, bool], list] = {}
        crowds: dict[tuple[bytes, int], tuple[int, int]] = {}
        count = 0
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            texts = batch["_data"].to_pylist()
            for doc, key, data, found in zip(batch["doc_id"].to_pylist(), batch["_key"].to_pylist(), texts,
                                             shared_anchors(texts)):
                for at, lo, end, part, crowded in found:
                    string = data[at:end] + data[lo:at]
                    if crowded:
                        least, most = crowds.get((string, at - lo), (doc, doc))
                        crowds[string, at - lo] = min(least, doc), max(most, doc)
                    else:
                        waiting.setdefault((part, False), []).append((string, at - lo, doc, key, lo))
                        count += 1
            if count + len(crowds) >= RUN_ITEMS:
                yield sorted_runs(waiting, crowds)
                waiting, crowds, count = {}, {}, 0
        if waiting or crowds:
            yield sorted_runs(waiting, crowds)

    def sorted_runs(waiting: dict, crowds: dict) -> pa.RecordBatch:
        for (string, before), docs in crowds.items():
            # The first and the last document stand for all that hold the string.
            waiting.setdefault((zlib.crc32(string) % merges, True), []).extend(
                (string, before, doc, 0, 0) for doc in set(docs))
        rows = []
        for (part, crowded), items in waiting.items():
            items.sort()
            strings, before, doc, key, start = zip(*items)
            rows.append((part, crowded, *front_code(strings), before, doc, key, start))
        kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 3, *[pa.list_(pa.int64())] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[
            "part", "crowded", "shared", "lengths", "rests", "before", "doc", "key", "start"])

    def merge(rows: pa.Table) -> pa.Table:
        crowded = rows["crowded"][0].as_py()
        coded = zip(*(rows[c].to_pylist() for c in ("shared", "lengths", "rests")))
        facts = [zip(*lists) for lists in zip(*(
            rows[c].to_pylist() for c in ("before", "doc", "key", "start")))]
        result: list[tuple] = []
        group: dict[tuple[bytes, int], list[tuple[int, int, int]]] = {}
        same: list[tuple[int, int, int]] = []
        last, last_before = b"", -1

        def finish() -> None:
            if crowded:
                result.extend((None, None, None, string[len(string) - before:] + string[:len(string) - before],
                               min(holders)[0], max(holders)[0]) for (string, before), holders in group.items())
            else:
                result.extend((*found, None, None, None) for found in covered(group))
            group.clear()

        for known_bytes, string, run in merge_runs([front_decode(*c) for c in coded]):
            before, doc, key, start = next(facts[run])
            equal = known_bytes == len(string) == len(last)
            if not equal or before != last_before:
                # Around a crowded anchor only equal strings meet here.
                if known_bytes < ANCHOR or crowded and not equal:
                    finish()
                same = group.setdefault((string, before), [])
                last, last_before = string, before
            same.append((doc, key, start))
        finish()
        kinds = [*[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 2]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*result) if result else [()] * 6, kinds)],
                                    names=["_key", "start", "end", "string", "first", "last"])

    def holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            texts = batch["_data"].to_pylist()
            rows = [(data[lo:end], doc, key, lo) for doc, key, data, found in zip(
                batch["doc_id"].to_pylist(), batch["_key"].to_pylist(), texts, shared_anchors(texts, 3))
                for _, lo, end, _, _ in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.binary(), pa.int64(), pa.int64(), pa.int64()))], names=["string", "doc", "_key", "at"])

    texts = docs.select("doc_id", "_key", "_data").where("doc_id is not null")
    merged = stored(texts.mapInArrow(
        runs, "part long, crowded boolean, shared binary, lengths binary, rests binary, before array<long>, "
              "doc array<long>, key array<long>, start array<long>").groupBy("part", "crowded").applyInArrow(
        merge, "_key long, start long, end long, string binary, first long, last long").groupBy("_key", "string").agg(
            F.collect_set(F.struct("start", "end")).alias("ranges"), F.min("first").alias("first"),
            F.max("last").alias("last")), "merged")
    ranges = merged.where("string is null").select("_key", "ranges")
    if any_crowd:
        # Different strings around a crowded anchor meet by every 50 bytes of theirs.
        windows = merged.where("string is not null").select("string", "first", "last", F.explode(
            F.expr(f"sequence(0, length(string) - {LENGTH})")).alias("from")).withColumn(
                "window", F.expr(f"substring(string, `from` + 1, {LENGTH})"))
        earliest = windows.groupBy("window").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
            .where("first < last").drop("last")
        in_order = F.row_number().over(Window.partitionBy("string", "first").orderBy("from"))
        firsts = windows.select("string", "from", "window").join(earliest, "window").select(
            "string", "first", "from", (F.col("from") - in_order).alias("stretch")) \
            .groupBy("string", "first", "stretch").agg(
                F.min("from").alias("from"), (F.max("from") + LENGTH).alias("to"))
        looked_up = texts.mapInArrow(holders, "string binary, doc long, _key long, at long") \
            .join(firsts, "string").where("first < doc").groupBy("_key").agg(F.collect_set(F.struct(
                (F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to")).alias("end"))).alias("ranges"))
        ranges = stored(ranges.unionByName(looked_up).groupBy("_key").agg(
            F.flatten(F.collect_list("ranges")).alias("ranges")), "ranges")
    return ranges.select("_key", F.col("ranges.start").alias("_starts"), F.col("ranges.end").alias("_ends"))


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """Cut from every document the passages that a document with a smaller id holds.

    ``text`` is read as UTF-8 bytes; a null text is empty.  Matches never cross documents and are
    judged on the input.  Adds n_bytes, n_removed (bytes), n_spans (removed runs) and ``kept``, the
    remaining bytes joined together, which may begin or end within a character; columns with these
    names are replaced.  Rows that repeat an id aren't compared with each other, and rows with a
    null id stay whole.
    """
    folder = work_dir(docs.sparkSession, "shared-passages")
    keyed = docs.withColumns({
        "_data": F.encode(F.coalesce("text", F.lit("")), "UTF-8"), "_key": F.xxhash64("doc_id", "text")})
    ranges = small_side(_passages(keyed, folder), F.size("_starts") * 16 + 48)

    def cut(batch: pa.RecordBatch) -> list[list]:
        rows = []
        for data, starts, ends in zip(*(batch[c].to_pylist() for c in ("_data", "_starts", "_ends"))):
            kept, at, spans = [], 0, 0
            for start, end in sorted(zip(starts or (), ends or ())):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, end)
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), spans, left))
        return [list(column) for column in zip(*rows)] if rows else [[]] * 4

    added = T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long") \
        .add("kept", "binary")
    return add_arrow_columns(keyed.join(ranges, "_key", "left"), added, cut) \
        .select(*[c for c in docs.columns if c not in added.names], *added.names)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document as shared passages, and a digest of what is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_shared_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
