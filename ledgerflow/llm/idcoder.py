"""Compression of token ids: id predictions of order 0 to 2 drive a range coder.

The ids after the last one and after the last two are remembered; each names a likely next id. How
often either has been right so far, counted within the block, splits the coder's range into three:
neither guess, the order-1 guess and the order-2 guess. The first part is shared out by how frequent
each id is in the segment (order 0). Blocks start from the same state and so decode on their own.

All blocks of a segment are coded side by side, one id of each at a time, with array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 2048
_GUESS_BITS = 12
_SLOTS = 256  # remembered contexts of each order in a block
_MOST_SEEN = 24  # outcomes counted; above this the counts are halved, so that later ids weigh more
_PRIOR = (0.4, 0.1, 0.2)  # counts that each outcome starts from
_STEPS = 64  # steps whose contexts and shares the encoder looks up at once
_U = np.uint64


@dataclass(frozen=True)
class CodedIds:
    """A coded segment: ids in total, order-0 counts, and per block its bytes and CRC-32 of its ids."""

    n_ids: int
    counts: bytes
    blocks: list[bytes]
    checksums: list[int]


def _shares(ids: np.ndarray) -> np.ndarray:
    """Share of each id out of 2**16, or of 2**20 if many differ; every id that occurs has at least 1."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    total = 1 << (16 if len(present) < 60_000 else 20)
    if len(present) >= total:
        raise ValueError("a segment may hold about a million different ids at most")
    room = total - len(present)
    shares = np.zeros(len(counts), np.int64)
    shares[present] = 1 + counts[present] * room // len(ids)
    shares[present[np.argmax(counts[present])]] += total - shares.sum()
    return shares


def _outcome_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each state and outcome: begin and size of its part of the range, out of 2**12, and the next state.

    A state counts how often neither guess held, the order-1 guess did, and the order-2 guess did.
    Outcomes are 0, 1 and 2 in that order; 3, when both guesses name the id, counts as 2. States are
    numbered in steps of four, so that a state and an outcome add up to a place in the tables.
    """
    counts = [(a, b, c) for a in range(_MOST_SEEN + 1) for b in range(_MOST_SEEN + 1 - a) for c in range(_MOST_SEEN + 1 - a - b)]
    number = {seen: 4 * i for i, seen in enumerate(counts)}
    begin, size, after = (np.zeros(4 * len(counts), np.int64) for _ in range(3))
    for seen, at in number.items():
        weights = np.add(seen, _PRIOR)
        parts = 1 + (weights * ((1 << _GUESS_BITS) - 3) / weights.sum()).astype(int)
        parts[0] += (1 << _GUESS_BITS) - parts.sum()
        for outcome in range(4):
            held = min(outcome, 2)
            then = tuple(n + (i == held) for i, n in enumerate(seen))
            if sum(then) > _MOST_SEEN:
                then = tuple(n // 2 for n in then)
            begin[at + outcome], size[at + outcome], after[at + outcome] = parts[:held].sum(), parts[held], number[then]
    return begin, size, after.astype(np.int32)


_BEGIN, _SIZE, _AFTER = _outcome_tables()


class _Guesses:
    """What each block has learned: the last id seen in each context, and how often guesses held."""

    def __init__(self, lanes: int):
        self.slot, self.first_state = np.arange(lanes) * _SLOTS, np.arange(lanes) * 4
        # Every step reads these at random places, which half the width keeps in the processor's cache.
        self.after_one = np.full(lanes * _SLOTS, -1, np.int32)
        self.after_two = np.full(lanes * _SLOTS, -1, np.int32)
        self.states = np.zeros(lanes * 4, np.int32)
        self.one = self.two = self.slot
        self.turned = np.zeros(lanes, np.int64)

    def next(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The guesses of order 2 and order 1 (-1: none) and the state that tells how far to trust them."""
        first, second = self.after_two.take(self.two), self.after_one.take(self.one)
        self.kind = self.first_state + (first == second)
        self.kind += first >> 30 & 2
        return first, second, self.states.take(self.kind)

    def contexts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The contexts of order 1 and 2 that each step's ids leave for the next one; ``ids`` has a row per step."""
        mixed = ids * 40503
        one = mixed >> 4 & _SLOTS - 1
        one += self.slot
        mixed >>= 9
        mixed &= _SLOTS - 1
        two = one.copy()
        two[0] ^= self.turned
        two[1:] ^= mixed[:-1]
        self.turned = mixed[-1]
        return one, two

    def learn(self, ids: np.ndarray, place: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        """Take in the ids that came, their places in the outcome tables and the contexts that they leave."""
        self.states[self.kind] = _AFTER.take(place)
        self.after_one[self.one] = ids
        self.after_two[self.two] = ids
        self.one, self.two = one, two


def encode_ids(ids: np.ndarray) -> CodedIds:
    """Code an array of ids; the last block may be shorter than the others."""
    if not len(ids):
        return CodedIds(0, b"", [], [])
    ids = ids.astype(np.int64)
    lanes = -(-len(ids) // BLOCK_IDS)
    shares = _shares(ids)
    below, bits = np.cumsum(shares) - shares, int(shares.sum()).bit_length() - 1
    # The last block is filled up with its last id; the reader cuts it at n_ids.
    steps = np.pad(ids, (0, lanes * BLOCK_IDS - len(ids)), mode="edge").reshape(lanes, BLOCK_IDS).T.copy()
    if lanes == 1:
        steps = steps[:len(ids)]
    model, lane, begins, whole = _Guesses(lanes), np.arange(lanes), _BEGIN << bits, 1 << bits
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    out, used = np.zeros((lanes, len(steps) + 2), np.uint32), np.zeros(lanes, np.int64)
    carried = [np.empty(0, np.int64)]  # places of ``out`` that are 1 too small
    for now, one, two, under, share in _looked_up(steps, model, below, shares):
        first, second, state = model.next()
        outcome = (now == first).view(np.int8) * np.int8(2)
        outcome += now == second
        place = state + outcome
        rest = outcome == 0
        part = _SIZE.take(place)
        start = under * rest
        start *= part
        start += begins.take(place)
        part *= np.where(rest, share, whole)
        width >>= _U(_GUESS_BITS + bits)
        moved = start.view(_U)
        moved *= width
        moved += low
        carry = moved < low
        if carry.any():
            over = np.flatnonzero(carry)
            carried.append(over * out.shape[1] + used.take(over) - 1)
        low = moved
        width *= part.view(_U)
        full = np.flatnonzero(width < _U(1 << 32))
        if len(full):
            ready = low.take(full)
            at = used.take(full)
            out[full, at] = ready >> _U(32)
            used[full] = at + 1
            low[full] = ready << _U(32)
            width[full] = width.take(full) << _U(32)
        model.learn(now, place, one, two)
    for part in (low >> _U(32), low & _U(0xFFFFFFFF)):
        out[lane, used] = part
        used += 1
    _carry(out.reshape(-1), np.concatenate(carried))
    blocks = [out[i, :n].astype("<u4").tobytes() for i, n in enumerate(used.tolist())]
    plain = ids.astype("<u4")
    checks = [zlib.crc32(plain[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return CodedIds(len(ids), zlib.compress(shares.astype("<u4").tobytes()), blocks, checks)


def _looked_up(steps: np.ndarray, model: _Guesses, below: np.ndarray, shares: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Each step's ids with the contexts that they leave and their order-0 parts, looked up for many steps at once."""
    for at in range(0, len(steps), _STEPS):
        some = steps[at:at + _STEPS]
        yield from zip(some.astype(np.int32), *model.contexts(some), below.take(some), shares.take(some))


def _carry(words: np.ndarray, places: np.ndarray) -> None:
    """Add one to the words at ``places``, as often as each is listed; a full word passes it on."""
    places, times = np.unique(places, return_counts=True)
    while len(places):
        sums = words[places] + times.astype(_U)
        words[places] = sums & _U(0xFFFFFFFF)
        full = sums >> _U(32) > 0
        places, times = places[full] - 1, np.ones(np.count_nonzero(full), np.int64)


def decode_ids(coded: CodedIds) -> np.ndarray:
    """The ids of a segment as uint32; raises ``ValueError`` if a block fails its checksum."""
    if not coded.n_ids:
        return np.empty(0, np.uint32)
    shares = np.frombuffer(zlib.decompress(coded.counts), "<u4").astype(np.int64)
    below, bits = np.cumsum(shares) - shares, int(shares.sum()).bit_length() - 1
    id_at = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    lanes = len(coded.blocks)
    words = np.zeros((lanes, max(map(len, coded.blocks)) // 4 + 1), _U)
    for i, block in enumerate(coded.blocks):
        words[i, :len(block) // 4] = np.frombuffer(block, "<u4")
    steps = np.empty((coded.n_ids if lanes == 1 else BLOCK_IDS, lanes), np.int64)
    model, begins, whole = _Guesses(lanes), _BEGIN << bits, 1 << bits
    code, width = words[:, 0] << _U(32) | words[:, 1], np.full(lanes, (1 << 64) - 1, _U)
    used = np.full(lanes, 2)
    top = _U((1 << _GUESS_BITS + bits) - 1)
    for step in steps:
        first, second, state = model.next()
        width >>= _U(_GUESS_BITS + bits)
        value = np.minimum(code // width, top).view(np.int64)
        outcome = (value >= begins.take(state + 1)).view(np.int8) + (value >= begins.take(state + 2))
        place = state + outcome
        rest = outcome == 0
        part = _SIZE.take(place)
        # Both are below 2**32, so the quotient in doubles has the right whole part.
        now = id_at.take((value * rest / part).astype(np.int64)).astype(np.int64)
        start = below.take(now)
        start *= rest
        start *= part
        start += begins.take(place)
        part *= np.where(rest, shares.take(now), whole)
        np.copyto(now, first, where=outcome == 2)
        np.copyto(now, second, where=outcome == 1)
        step[:] = now
        code -= start.view(_U) * width
        width *= part.view(_U)
        full = np.flatnonzero(width < _U(1 << 32))
        if len(full):
            at = used.take(full)
            code[full] = code.take(full) << _U(32) | words[full, np.minimum(at, words.shape[1] - 1)]
            used[full] = at + 1
            width[full] = width.take(full) << _U(32)
        one, two = model.contexts(now[None])
        model.learn(now, place, one[0], two[0])
    ids = steps.T.reshape(-1)[:coded.n_ids].astype("<u4")
    for i, check in enumerate(coded.checksums):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) != check:
            raise ValueError(f"block {i} is damaged")
    return ids
