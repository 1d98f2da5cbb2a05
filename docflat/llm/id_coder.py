"""Adaptive context-mixing range coder for blocks of 16-bit token ids.

Three models predict each id of a block: order 2 and order 1 name the id that last followed the
same two ids or the same id, and order 0 is the distribution of the ids so far.  Each gets a share
of the coder's interval in line with its hits.  Shares and the order-0 distribution are renewed
when the block has doubled in length.  An id that no model knows is stored as it is.

Blocks don't depend on each other.  Many are coded side by side, one array element per block.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1 << 14
#: Where the models are renewed.
EPOCHS = [0, 1 << 10, 1 << 11, 1 << 12, 1 << 13, BLOCK_IDS]
#: Slots of the coder's interval.  Few slots keep the tables of many blocks in the processor's cache.
_SLOT_BITS = 14
_TOTAL = 1 << 14
_IDS = 1 << 16
_CONTEXTS = 1 << 13
_LOW = 1 << 32
_REST = _LOW - 1
_PART = (1 << 16) - 1


def _mixed(last: np.ndarray) -> np.ndarray:
    """Last ids spread over 32 bits; like all sums of them, they wrap around."""
    return last * np.uint32(0x85EBCA77)


def _context(mixed: np.ndarray) -> np.ndarray:
    """Table position of spread ids."""
    return mixed >> np.uint32(19)


def _with_pair(before: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """The two ids before spread together, the last one already being so."""
    return before * np.uint32(0x9E3779B1) + mixed


def _last_follower(context: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each position, the id that followed the last equal context of the row, else 0."""
    found = np.zeros_like(ids)
    for row, keys, values in zip(found, context, ids):
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        row[order[1:]] = values[order[:-1]] * (keys[1:] == keys[:-1])
    return found


def _shares(hits2: np.ndarray, hits1: np.ndarray, seen: int) -> tuple[np.ndarray, np.ndarray]:
    """Interval shares of order 2 and order 1, from their hits among ``seen`` ids."""
    return tuple((hits * 14000 // max(seen, 1) + 16).astype(np.int64) if seen
                 else np.full(len(hits), 512) for hits in (hits2, hits1))


def _order0(ids: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids seen so far and their parts of the interval left; some of it stays for new ids."""
    if not len(ids):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    room -= room * len(known) // (2 * len(ids)) + 64 + len(known)
    return known, counts[known] * max(room, 0) // len(ids) + 1


def encode_blocks(ids: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Code each row of ``ids`` (uint16, up to ``BLOCK_IDS`` columns) into digits and literals."""
    lanes, length = ids.shape
    before = np.zeros((lanes, length + 2), np.uint16)
    before[:, 2:] = ids
    mixed = _mixed(before[:, 1:-1])
    guess1 = _last_follower(_context(mixed).astype(np.uint16), ids)
    guess2 = _last_follower(_context(_with_pair(before[:, :-2], mixed)).astype(np.uint16), ids)
    hit2 = guess2 == ids
    hit1 = (guess1 == ids) & ~hit2
    # The part of the interval that codes an id: its begin, and its width in the upper half.
    parts_of = np.zeros((lanes, length), np.uint32)
    literal = np.zeros((lanes, length), bool)
    part_of = np.zeros(_IDS, np.uint32)
    for lo, hi in zip(EPOCHS[:-1], EPOCHS[1:]):
        if lo >= length:
            break
        share2, share1 = _shares(hit2[:, :lo].sum(1), hit1[:, :lo].sum(1), lo)
        for lane in range(lanes):
            s2, s1 = int(share2[lane]), int(share1[lane])
            known, parts = _order0(ids[lane, :lo], _TOTAL - s2 - s1)
            ends = np.cumsum(parts) + s2 + s1
            new_from = int(ends[-1]) if len(ends) else s2 + s1
            part_of[known] = ends - parts | parts << 16
            inside, two, one = ids[lane, lo:hi], hit2[lane, lo:hi], hit1[lane, lo:hi]
            found = part_of[inside]
            part_of[known] = 0
            new = found == 0
            found[new] = new_from | _TOTAL - new_from << 16
            found[one] = s2 | s1 << 16
            found[two] = s2 << 16
            literal[lane, lo:hi] = new & ~two & ~one
            parts_of[lane, lo:hi] = found
    low, span = np.zeros(lanes, np.int64), np.full(lanes, (1 << 48) - 1)
    digits = np.zeros((lanes, length + 4), np.int32)
    used = np.zeros(lanes, np.int64)
    for part in np.ascontiguousarray(parts_of.T):
        part = part.astype(np.int64)
        step = span >> _SLOT_BITS
        low += step * (part & _PART)
        span = step * (part >> 16)
        full = np.flatnonzero(span < _LOW)
        some = low[full]
        digits[full, used[full]] = some >> 32
        low[full] = (some & _REST) << 16
        span[full] <<= 16
        used[full] += 1
    for shift in range(3):
        digits[np.arange(lanes), used + shift] = low >> 32
        low = (low & _REST) << 16
    while (over := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += over[:, 1:]
    return [(digits[k, :used[k] + 3].astype("<u2").tobytes(), ids[k][literal[k]].astype("<u2").tobytes())
            for k in range(lanes)]


def decode_blocks(coded: list[tuple[bytes, bytes]], length: int) -> np.ndarray:
    """The ids of blocks that hold ``length`` ids each."""
    lanes = len(coded)
    digits = np.zeros((lanes, max(len(d) for d, _ in coded) // 2 + 2), np.uint16)
    literals = np.zeros((lanes, max(len(x) for _, x in coded) // 2 + 1), np.uint16)
    for k, (d, x) in enumerate(coded):
        digits[k, :len(d) // 2] = np.frombuffer(d, "<u2")
        literals[k, :len(x) // 2] = np.frombuffer(x, "<u2")
    value = digits[:, :3].astype(np.int64) @ np.array([1 << 32, 1 << 16, 1])
    span = np.full(lanes, (1 << 48) - 1)
    at_digit = np.arange(lanes) * digits.shape[1] + 3
    at_literal = np.arange(lanes) * literals.shape[1]
    digits, literals = digits.ravel(), literals.ravel()
    slot_row = np.arange(lanes) * _TOTAL
    # Order 1 in the first row, order 2 in the second.
    context_row = np.arange(2 * lanes).reshape(2, lanes) * _CONTEXTS
    follow, mixed = np.zeros(2 * lanes * _CONTEXTS, np.uint16), np.zeros((2, lanes), np.uint32)
    # What a slot stands for: where its part of the interval begins, how wide that is, and an id.
    slots = np.zeros((lanes, _TOTAL), np.int64)
    ids = np.zeros((length, lanes), np.uint16)
    before = last = np.zeros(lanes, np.uint16)
    hits2, hits1 = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    for lo, hi in zip(EPOCHS[:-1], EPOCHS[1:]):
        if lo >= length:
            break
        share2, share1 = _shares(hits2, hits1, lo)
        new_from = np.zeros(lanes, np.int64)
        for lane, seen in enumerate(np.ascontiguousarray(ids[:lo].T)):
            s2, s1 = int(share2[lane]), int(share1[lane])
            known, parts = _order0(seen, _TOTAL - s2 - s1)
            widths = np.concatenate([[s2, s1], parts, [0]])
            widths[-1] = _TOTAL - widths.sum()
            starts = np.cumsum(widths) - widths
            names = np.concatenate([[0, 0], known, [0]])
            slots[lane] = np.repeat(starts | widths << 16 | names << 32, widths)
            new_from[lane] = starts[-1]
        first2, first1 = share2, share2 + share1
        meanings = slots.ravel()
        for t in range(lo, min(hi, length)):
            step = span >> _SLOT_BITS
            # Both are below 2**48, so that this quotient is never rounded up to a whole number.
            slot = np.minimum((value / step).astype(np.int64), _TOTAL - 1)
            found = meanings.take(slot_row + slot)
            mixed[0] = _mixed(last)
            mixed[1] = _with_pair(before, mixed[0])
            at = context_row + _context(mixed)
            guess1, guess2 = follow.take(at)
            now = (found >> 32).astype(np.uint16)
            np.copyto(now, guess1, where=slot < first1)
            np.copyto(now, guess2, where=slot < first2)
            fresh = np.flatnonzero(slot >= new_from)
            where = at_literal[fresh]
            now[fresh] = literals[where]
            at_literal[fresh] = where + 1
            value -= step * (found & _PART)
            span = step * (found >> 16 & _PART)
            full = np.flatnonzero(span < _LOW)
            where = at_digit[full]
            value[full] = value[full] << 16 | digits[where]
            span[full] <<= 16
            at_digit[full] = where + 1
            right2 = guess2 == now
            hits2 += right2
            hits1 += (guess1 == now) > right2
            follow[at] = now
            ids[t] = now
            before, last = last, now
    return np.ascontiguousarray(ids.T)
