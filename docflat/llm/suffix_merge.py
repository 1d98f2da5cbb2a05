"""Sorted runs of byte strings: front coding and a merge that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix, of which ``start`` bytes are known to agree."""
    end = min(len(a), len(b))
    a, b = a[start:end], b[start:end]
    if a == b:
        return end
    # The highest bit that differs lies in the first byte that differs.
    return end - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7 >> 3)


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Lengths shared with the string before, lengths of the rests, and the rests.

    The strings are sorted and shorter than 256 bytes.
    """
    shared, rests, before = bytearray(), [], b""
    for string in strings:
        n = common_prefix(before, string)
        shared.append(n)
        rests.append(string[n:])
        before = string
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def front_decode(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a run, each with the length it shares with the one before."""
    at, string = 0, b""
    for n, length in zip(shared, lengths):
        string = string[:n] + rests[at:at + length]
        at += length
        yield n, string


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: (length shared with the string before, string, run).

    Python's sort finds the runs in the joined list and merges them; of equal strings, those of
    earlier runs come first.
    """
    merged = [(string, number) for number, run in enumerate(runs) for _, string in run]
    merged.sort()
    before = b""
    for string, number in merged:
        yield common_prefix(before, string), string, number
        before = string
