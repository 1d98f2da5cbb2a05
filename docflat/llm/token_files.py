"""Token files: a corpus as compressed token ids in ascending document order.

A token file set is a Parquet folder with one row per block of ids.  Every row holds the range of
ids it covers within its part, the documents with their numbers of ids, the checksum of the ids
and the coded ids themselves (see :mod:`docflat.llm.id_coder`), so any block can be read alone.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from docflat.llm.arrow_columns import add_arrow_columns
from docflat.llm.id_coder import BLOCK_IDS, decode_blocks, encode_blocks
from docflat.session import read_table, work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Blocks coded side by side in a task.
LANES = 384
#: Documents whose words are looked up together.
ROWS_AT_ONCE = 2_000
#: Encoded words that a Python worker remembers; beyond that it keeps those of the last half.
MAX_CACHED = 800_000
_FILE_SCHEMA = ("part int, block int, doc_ids array<long>, doc_rows array<long>, "
                "doc_counts array<int>, n_ids int, crc32 long, digits binary, literals binary")


#: Split pattern of tokenizers that keep letters apart from other characters.
_LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE, _MARK, _LETTER, _OTHER = range(4)
#: Marks are ASCII digits and signs, but not the apostrophe, which may belong to the letters after it.
_KINDS = bytes(_SPACE if b in b" \n" else _LETTER if 97 <= b | 32 <= 122 and b < 128
               else _MARK if 33 <= b <= 126 and b != 39 else _OTHER for b in range(256))


class _Encoder:
    """A tokenizer with the ids of words that it encoded before."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token files hold ids below 65,536")
        rules = json.loads(self.tokenizer.to_str())
        steps = json.dumps([rules["normalizer"], rules["pre_tokenizer"]])
        self.letters_apart = '"Lowercase"' in steps and json.dumps(_LETTERS_APART) in steps
        # Lower-case ASCII letters reach the model as they are.
        self.model_alone = Tokenizer(self.tokenizer.model) if self.letters_apart else self.tokenizer
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, words: list[bytes]) -> list[bytes]:
        """16-bit ids of distinct words."""
        known, older = self.known, self.older
        if len(known) > MAX_CACHED // 2:
            # Words that are still in use come back from the older half; the others are forgotten.
            known, older = self.known, self.older = {}, known
        new: tuple[list[bytes], list[bytes]] = [], []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                else:
                    new[word.isalpha()].append(word)
        for tokenizer, some in zip((self.tokenizer, self.model_alone), new):
            found = tokenizer.encode_batch_fast([word.decode() for word in some], add_special_tokens=False)
            known.update((word, array("H", encoded.ids).tobytes()) for word, encoded in zip(some, found))
        return [known[word] for word in words]


_load = lru_cache(maxsize=1)(_Encoder)


def _split(texts: list[bytes], letters_apart: bool) -> tuple[pa.Array, np.ndarray]:
    """Words of ``texts`` that can be encoded alone, and where those of each text begin.

    No tokenizer used here joins characters across a space.  With ``letters_apart``, runs of letters
    are also cut from the marks around them and lower-cased, so that far fewer words are different.
    """
    joined = b"\n".join(texts) + b"\n"
    data, kinds = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(_KINDS), np.uint8)
    inside = kinds != _SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if letters_apart:
        # Letters from U+00C0 to U+00FF are written as 0xC3 and a second byte; two signs stand among them.
        latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter, mark = kinds == _LETTER, kinds == _MARK
        letter[:-1] |= latin
        letter[1:] |= latin
        begins[1:] |= (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        # A letter may form one character with an accent after it, which has to happen before lower-casing.
        before = np.flatnonzero(data > 0xC3) - 1
        lower = np.frombuffer(bytearray(joined.translate(_LOWER)), np.uint8)
        lower[before] = data[before]
        data = lower
    starts = np.flatnonzero(begins)
    # Where each word begins once the spaces are gone.
    kept = np.flatnonzero(begins[inside])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(kept, np.count_nonzero(inside))), pa.py_buffer(data[inside])])
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return words, np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))


def token_ids(texts: pa.Array, path: str) -> list[bytes]:
    """16-bit ids of each text.  Texts are encoded word by word, and each word only once."""
    encoder = _load(path)
    words, bounds = _split([text or b"" for text in texts.cast(pa.binary()).to_pylist()], encoder.letters_apart)
    words = words.dictionary_encode()
    coded = encoder.encode(words.dictionary.to_pylist())
    ids = np.frombuffer(b"".join(coded), "<u2")
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 2
    # Copy the ids of every word to where the word stands.
    at = words.indices.to_numpy()
    counts = sizes[at]
    ends = np.cumsum(counts)
    shift = (np.cumsum(sizes) - sizes)[at] - (ends - counts)
    ids = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, counts)].tobytes()
    bounds = (2 * np.concatenate([[0], ends])[bounds]).tolist()
    return [ids[start:end] for start, end in zip(bounds, bounds[1:])]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every ``text`` and write the ids to ``path`` in ascending ``doc_id`` order.

    The whole text is encoded without special tokens, and id 2 ends each document; a null text
    counts as empty.  Rows with a null id come first, and rows that repeat an id stay separate.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, row = TaskContext.get().partitionId(), 0, 0
        end = np.array([END_ID], "<u2").tobytes()
        waiting = bytearray()
        pieces: list[tuple[int | None, int, int]] = []

        def coded(n_blocks: int, length: int) -> pa.RecordBatch:
            """Code the first ids that wait; documents are cut where blocks end."""
            nonlocal block, pieces
            ids = np.frombuffer(bytes(waiting[:2 * n_blocks * length]), "<u2").reshape(n_blocks, -1)
            del waiting[:2 * n_blocks * length]
            rows, at = [], 0
            for lane, (digits, literals) in zip(ids, encode_blocks(ids)):
                room, inside = length, []
                while room:
                    doc, number, count = pieces[at]
                    taken = min(room, count)
                    inside.append((doc, number, taken))
                    room -= taken
                    pieces[at] = (doc, number, count - taken)
                    at += taken == count
                names, numbers, counts = zip(*inside)
                rows.append((part, block, names, numbers, counts, length, zlib.crc32(lane.tobytes()),
                             digits, literals))
                block += 1
            pieces = pieces[at:]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW_TYPES)], names=_NAMES)

        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches
                      for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            for doc, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"], tokenizer_file)):
                waiting += ids + end
                pieces.append((doc, row, len(ids) // 2 + 1))
                row += 1
                while len(waiting) >= 2 * LANES * BLOCK_IDS:
                    yield coded(LANES, BLOCK_IDS)
        if len(waiting) >= 2 * BLOCK_IDS:
            yield coded(len(waiting) // (2 * BLOCK_IDS), BLOCK_IDS)
        if waiting:
            yield coded(1, len(waiting) // 2)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(run, _FILE_SCHEMA).write.parquet(path))


_NAMES = [part.split()[0] for part in _FILE_SCHEMA.split(", ")]
_ARROW_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                pa.list_(pa.int32()), pa.int32(), pa.int64(), pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the blocks of a token file set.

    Returns one row per document and block it touches: part, row (the document's number within
    the part), doc_id, block, and ``ids`` as little-endian unsigned 32-bit integers.  A block
    whose ids don't match its checksum raises an error.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, LANES) for b in batches for at in range(0, b.num_rows, LANES)):
            rows = batch.to_pylist()
            for length in {r["n_ids"] for r in rows}:
                yield decoded([r for r in rows if r["n_ids"] == length], length)

    def decoded(rows: list[dict], length: int) -> pa.RecordBatch:
        found = []
        for r, ids in zip(rows, decode_blocks([(r["digits"], r["literals"]) for r in rows], length)):
            if zlib.crc32(ids.astype("<u2").tobytes()) != r["crc32"]:
                raise ValueError(f"part {r['part']}, block {r['block']}: wrong checksum")
            wide, start = ids.astype("<u4").tobytes(), 0
            for doc, row, count in zip(r["doc_ids"], r["doc_rows"], r["doc_counts"]):
                found.append((r["part"], row, doc, r["block"], wide[start:start + 4 * count]))
                start += 4 * count
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                          names=["part", "row", "doc_id", "block", "ids"])

    return spark.read.parquet(path).mapInArrow(
        run, "part int, row long, doc_id long, block int, ids binary")


def _times(matrix: list[int], vector: int) -> int:
    total = 0
    for column in matrix:
        if vector & 1:
            total ^= column
        vector >>= 1
    return total


@lru_cache(maxsize=64)
def _zeros(power: int) -> tuple[int, ...]:
    """What 2**power zero bytes do to a CRC-32, as a matrix over bits."""
    if power:
        half = _zeros(power - 1)
        return tuple(_times(half, column) for column in half)
    matrix = [0xEDB88320, *(1 << k for k in range(31))]
    for _ in range(3):
        matrix = [_times(matrix, column) for column in matrix]
    return tuple(matrix)


def joined_crc32(first: int, second: int, length: int) -> int:
    """CRC-32 of two byte strings in a row, from their own and the length of the second."""
    for power in range(length.bit_length()):
        if length >> power & 1:
            first = _times(_zeros(power), first)
    return first ^ second


def document_token_files(spark: SparkSession, sf_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files, read them back, and describe each document's ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id,
    and ``ids_crc32`` is the checksum of these as 32-bit integers.
    """
    path = work_dir(spark, "token-files")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(read_table(spark, sf_dir, "documents").select("doc_id", "text"), path, file)
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def combine(batch: pa.RecordBatch) -> list[list]:
        checks = []
        for pieces in batch["pieces"].to_pylist():
            total = pieces[0]["crc"]
            for piece in pieces[1:]:
                total = joined_crc32(total, piece["crc"], 4 * piece["n"])
            checks.append(total)
        return [checks]

    pieces = read_token_files(spark, path).select(
        "part", "row", "doc_id", F.struct("block", F.expr("length(ids) div 4").alias("n"),
                                          F.crc32("ids").alias("crc")).alias("piece"))
    whole = pieces.groupBy("part", "row", "doc_id").agg(
        F.sum("piece.n").alias("n_tokens"), F.sort_array(F.collect_list("piece")).alias("pieces"))
    whole = add_arrow_columns(whole, T.StructType().add("ids_crc32", "long"), combine).drop("pieces")
    running = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(running), F.lit(0))
    return whole.withColumn("inside", inside).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
