"""Byte-level BPE encoding and decoding with a public rank file.

Each piece of a text is merged on its own.  A segment tree over the piece's byte positions holds
the leftmost pair of lowest rank; a merge updates the tree only at its live neighbours, so a
piece of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.llm.arrow_columns import add_arrow_columns
from docflat.session import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern published with the rank file, with Unicode white space spelled out.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+|["
    + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + "]+")
#: Encoded pieces that a Python worker remembers, and the longest piece worth remembering.
MAX_CACHED, MAX_CACHED_CHARS = 400_000, 64
_NONE = 1 << 62


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost adjacent pair of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))

    def pair(i: int) -> int:
        """Rank and position of the pair that starts at i, as one comparable number."""
        j = after[i]
        rank = ranks.get(piece[i:after[j]]) if j < n else None
        return _NONE if rank is None else rank << 32 | i

    tree = [_NONE] * leaves + [pair(i) for i in range(n)] + [_NONE] * (leaves - n)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            value = value if value < other else other
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] != _NONE:
        i = tree[1] & 0xFFFFFFFF
        j = after[i]
        after[i] = after[j]
        before[after[i]] = i
        put(j, _NONE)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class _Pieces(dict):
    """Packed ids by piece; encodes a piece when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece(piece.encode(), self.ranks)
        packed = b"".join([i.to_bytes(4, "little") for i in ids])
        if len(piece) <= MAX_CACHED_CHARS:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[_Pieces, dict[int, bytes]]:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return _Pieces(ranks), {rank: token for token, rank in ranks.items()}


def _encode(text: str | None, pieces: _Pieces) -> bytes:
    return b"".join(map(pieces.__getitem__, SPLIT.findall(text or "")))


def _decode(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids or b"").cast("I")))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids`` to every document: its ids as little-endian unsigned 32-bit integers.

    The whole ``text`` is encoded, without special tokens; a null text counts as empty and gives
    no ids.  Repeated rows and all other columns stay.  The rank file is read from
    ``tokenizer_dir`` (default: the environment variable ``TOKENIZER_DIR``) on every worker.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)

    def compute(batch: pa.RecordBatch) -> list[list]:
        pieces, _ = _load(path)
        return [[_encode(text, pieces) for text in batch.column("text").to_pylist()]]

    return add_arrow_columns(docs, T.StructType().add("token_ids", T.BinaryType()), compute)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids`` as :func:`encode_texts` does and ``decoded`` as :func:`decode_ids` does,
    in one pass over the texts."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)

    def compute(batch: pa.RecordBatch) -> list[list]:
        pieces, tokens = _load(path)
        encoded = [_encode(text, pieces) for text in batch.column("text").to_pylist()]
        return [encoded, [_decode(ids, tokens) for ids in encoded]]

    added = T.StructType().add("token_ids", T.BinaryType()).add("decoded", T.BinaryType())
    return add_arrow_columns(docs, added, compute)


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for; null ids give no bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)

    def compute(batch: pa.RecordBatch) -> list[list]:
        _, tokens = _load(path)
        return [[_decode(ids, tokens) for ids in batch.column("token_ids").to_pylist()]]

    return add_arrow_columns(encoded, T.StructType().add("decoded", T.BinaryType()), compute)


def document_token_digests(spark: SparkSession, sf_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_dir).select(
        "doc_id", F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
