"""Compact, exact storage of token ids: an adaptive range coder over many blocks at once.

Ids are cut into blocks.  Each block is coded by itself, from the same initial
state, and carries its own checksum, so a damaged block harms no other.  All
blocks advance together, one id a step, as numpy arrays with a lane per block.

The model mixes three predictions of the next id:

* order 2 and order 1: the id that last followed the two ids before, or the one
  before.  How often such a prediction has held so far, given its record, is its
  weight;
* order 0: how common each id is.  A table of the common ids comes before the
  blocks, and all start from it.  Ids that are not in it are equally likely.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids of a block.
BLOCK = 2048
#: Ids are smaller than this.
MAX_ID = 1 << 20

_SLOTS = 512  # contexts that a lane remembers for either order
_BITS = np.uint64(16)  # weights of a step are whole numbers that add up to 1 << 16, and so are shares of order 0
_ALL = 1 << 16
_MOST = 15 << 12  # orders 2 and 1 together weigh this much at most, so every id can be coded
_LEAST_RARE = 16  # share of all ids that are not in the table
# Stand for ids when order 0 is asked: one that another order has guessed, and any that is not in the table.
_GUESSED, _RARE = MAX_ID, MAX_ID + 1
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
_UNIT = np.uint64(16)

# A prediction has a record from 0 to 15.  A hit adds one, a miss halves it, and a miss at 0 replaces the prediction.
_RECORD = np.arange(16)
_WEIGHT = (62000 * (_RECORD + 0.06) / (_RECORD + 1.2)).astype(np.int64)
_AFTER_HIT = np.minimum(_RECORD + 1, 15) - _RECORD
_AFTER_MISS = _RECORD // 2 - _RECORD
_STEP = np.concatenate([_AFTER_MISS, _AFTER_HIT])


def _pick(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table[at]``; places beyond the end count as the last, which spares numpy a check."""
    return table.take(at, mode="clip")


class _CommonIds:
    """Order 0: ``ids`` in ascending order with their ``shares`` of ``1 << 16``; the rest is for all other ids."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids, shares
        ends = np.cumsum(shares, dtype=np.int64)
        rest = int(ends[-1]) if len(ends) else 0
        #: Where each id's share starts and how large it is.  That of a guessed id is everything.
        self.start_of = np.full(MAX_ID + 2, rest, np.uint64)
        self.share_of = np.full(MAX_ID + 2, _ALL - rest, np.uint64)
        self.start_of[ids], self.share_of[ids] = ends - shares, shares
        self.start_of[_GUESSED], self.share_of[_GUESSED] = 0, _ALL
        self.is_rare = np.ones(MAX_ID + 2, bool)
        self.is_rare[ids] = self.is_rare[_GUESSED] = False
        #: The id that holds each of the places.
        self.holder = np.full(_ALL, _RARE)
        self.holder[:rest] = np.repeat(ids, shares)

    @classmethod
    def of(cls, ids: np.ndarray) -> _CommonIds:
        """The ids that occur often enough to be worth an entry."""
        counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
        common = np.flatnonzero(counts >= max(4, 2 * len(ids) / _ALL))
        spare = _ALL - _LEAST_RARE - len(common)
        return cls(common, 1 + counts[common] * spare // max(1, len(ids)))

    def pack(self) -> bytes:
        return self.ids.astype("<u4").tobytes() + self.shares.astype("<u2").tobytes()

    @classmethod
    def unpack(cls, data: bytes) -> _CommonIds:
        n = len(data) // 6
        return cls(np.frombuffer(data, "<u4", n).astype(np.int64), np.frombuffer(data, "<u2", n, 4 * n).astype(np.int64))


class _Model:
    """Orders 2 and 1 of all lanes.  Encoder and decoder feed it the same ids, so both see the same weights."""

    def __init__(self, lanes: int):
        self.slots = np.arange(lanes) * _SLOTS
        self.tables = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]
        self.before = [np.zeros(lanes, np.int64) for _ in range(2)]

    def predict(self) -> None:
        """Set the ids that orders 2 and 1 predict, and up to where their shares of ``1 << 16`` reach."""
        one, two = self.before
        self.at = [self.slots + ((one * 40503 + two * 30011 >> 4) & _SLOTS - 1), self.slots + (one & _SLOTS - 1)]
        self.entries = [_pick(table, at).astype(np.int64) for table, at in zip(self.tables, self.at)]
        self.records = [entry & 15 for entry in self.entries]
        self.second, self.first = (entry >> 4 for entry in self.entries)
        second, first = (_pick(_WEIGHT, record) for record in self.records)
        first = ((_MOST - second) * (first >> 4)) >> 12
        # Two orders that agree add their weights.
        self.second_end = (second + first * (self.second == self.first)).view(np.uint64)
        self.first_end = (second + first).view(np.uint64)

    def update(self, ids: np.ndarray) -> None:
        fresh = ids << 4
        for table, at, entry, record, guess in zip(self.tables, self.at, self.entries, self.records, (self.second, self.first)):
            hit = guess == ids
            table[at] = np.where(hit | (record > 0), entry + _pick(_STEP, record + 16 * hit), fresh)
        self.before = [ids, self.before[0]]

    def end_last(self) -> None:
        """Go on without the last lane, which has ended."""
        self.slots = self.slots[:-1]
        self.before = [ids[:-1] for ids in self.before]


class _Interval:
    """Each lane's part of the number line: from ``low``, ``width`` wide."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)

    def narrow(self, start: np.ndarray, share: np.ndarray) -> None:
        """Keep ``share`` parts from part ``start`` on, of ``1 << 16``."""
        self.width >>= _BITS
        self.low += self.width * start
        self.width *= share

    def pick(self, lanes: np.ndarray, ids: np.ndarray) -> None:
        """Keep the part of an id, of ``MAX_ID`` equal ones, in some lanes."""
        self.width[lanes] //= np.uint64(MAX_ID)
        self.low[lanes] += self.width[lanes] * ids.astype(np.uint64)

    def settled(self) -> np.ndarray:
        """Which lanes' highest 16 bits are final; too narrow intervals are cut until theirs are."""
        due = (self.low ^ (self.low + self.width)) < _TOP
        short = self.width < _BOTTOM
        short &= ~due
        if short.any():
            self.width[short] = (np.uint64(0) - self.low[short]) & (_BOTTOM - np.uint64(1))
            due |= short
        return due

    def shift(self, due: np.ndarray) -> np.ndarray:
        bits = due * _UNIT
        self.low <<= bits
        self.width <<= bits
        return bits

    def end_last(self) -> None:
        self.low, self.width = self.low[:-1], self.width[:-1]


def _lengths(n: int) -> list[int]:
    return [min(BLOCK, n - start) for start in range(0, n, BLOCK)]


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "little")


def encode(ids: np.ndarray) -> list[bytes]:
    """The table of common ids and the code of each block, each with a checksum in front (a block's is that of its ids)."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < MAX_ID:
        raise ValueError(f"token ids must lie between 0 and {MAX_ID - 1}")
    lengths = _lengths(len(ids))
    lanes = len(lengths)
    columns = np.zeros(lanes * BLOCK, np.int32)
    columns[: len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, BLOCK).T)
    common, model, interval = _CommonIds.of(ids), _Model(lanes), _Interval(lanes)
    # Settled bits of all lanes, and which lanes had any.
    units, written = [], []
    tails = [b""] * lanes
    for step in range(max(lengths, default=0)):
        if step == lengths[-1]:
            tails[-1] = _rest(interval.low[-1])
            model.end_last()
            interval.end_last()
        now = columns[step, : len(interval.low)].astype(np.int64)
        model.predict()
        second, first = model.second == now, model.first == now
        start = np.where(second, np.uint64(0), np.where(first, model.second_end, model.first_end))
        end = np.where(second, model.second_end, np.where(first, model.first_end, np.uint64(_ALL)))
        interval.narrow(start, end - start)
        # What neither order has guessed.
        left = np.where(second | first, _GUESSED, now)
        interval.narrow(_pick(common.start_of, left), _pick(common.share_of, left))
        rare = _pick(common.is_rare, left)
        if rare.any():
            rare = np.flatnonzero(rare)
            interval.pick(rare, now[rare])
        due = interval.settled()
        while due.any():
            units.append((interval.low >> np.uint64(48)).astype("<u2"))
            written.append(due)
            interval.shift(due)
            due = interval.settled()
        model.update(now)
    tails[: len(interval.low)] = map(_rest, interval.low)
    codes = [code + tail for code, tail in zip(_by_lane(units, written, lanes), tails)]
    sums = [_checksum(ids[start : start + BLOCK].astype("<u4").tobytes()) for start in range(0, len(ids), BLOCK)]
    table = common.pack()
    return [_checksum(table) + table, *(checksum + code for checksum, code in zip(sums, codes))]


def _rest(low: np.uint64) -> bytes:
    return b"".join((int(low) >> shift & 0xFFFF).to_bytes(2, "little") for shift in (48, 32, 16, 0))


def _by_lane(units: list[np.ndarray], written: list[np.ndarray], lanes: int) -> list[bytes]:
    """The units that each lane has written, end to end."""
    table, used = np.zeros((len(units), lanes), "<u2"), np.zeros((len(units), lanes), bool)
    for row, mask, unit, due in zip(table, used, units, written):
        row[: len(unit)], mask[: len(due)] = unit, due
    return [row[mask].tobytes() for row, mask in zip(np.ascontiguousarray(table.T), np.ascontiguousarray(used.T))]


def decode(codes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode` turned into ``codes``; raises if the table or a block is damaged."""
    table, *codes = codes
    if _checksum(table[4:]) != table[:4]:
        raise ValueError("the table of common ids is damaged")
    lengths = _lengths(n)
    lanes = len(lengths)
    units = [np.frombuffer(code, "<u2", offset=4) for code in codes]
    read = np.zeros((lanes, max(map(len, units), default=0) + 8), np.uint16)
    for row, unit in zip(read, units):
        row[: len(unit)] = unit
    common, model, interval = _CommonIds.unpack(table[4:]), _Model(lanes), _Interval(lanes)
    flat, next_unit = read.ravel(), np.arange(lanes) * read.shape[1] + 4
    code = np.zeros(lanes, np.uint64)
    for column in read.T[:4]:
        code = code << _UNIT | column
    columns = np.zeros((BLOCK, lanes), np.int32)
    for step in range(max(lengths, default=0)):
        if step == lengths[-1]:
            model.end_last()
            interval.end_last()
            code, next_unit = code[:-1], next_unit[:-1]
        model.predict()
        part = interval.width >> _BITS
        value = code - interval.low
        second = value < part * model.second_end
        guessed = value < part * model.first_end
        start = np.where(second, np.uint64(0), np.where(guessed, model.second_end, model.first_end))
        end = np.where(second, model.second_end, np.where(guessed, model.first_end, np.uint64(_ALL)))
        interval.narrow(start, end - start)
        place = np.minimum((code - interval.low) // (interval.width >> _BITS), np.uint64(_ALL - 1))
        left = np.where(guessed, _GUESSED, _pick(common.holder, place.view(np.int64)))
        now = np.where(second, model.second, np.where(guessed, model.first, left))
        interval.narrow(_pick(common.start_of, left), _pick(common.share_of, left))
        rare = np.flatnonzero(left == _RARE)
        if len(rare):
            places = (code[rare] - interval.low[rare]) // (interval.width[rare] // np.uint64(MAX_ID))
            now[rare] = np.minimum(places, np.uint64(MAX_ID - 1))
            interval.pick(rare, now[rare])
        due = interval.settled()
        while due.any():
            bits = interval.shift(due)
            code = code << bits | _pick(flat, next_unit) * due
            next_unit += due
            due = interval.settled()
        columns[step, : len(now)] = now
        model.update(now)
    ids = columns.T.ravel()[:n]
    for i, (length, code) in enumerate(zip(lengths, codes)):
        if _checksum(ids[i * BLOCK : i * BLOCK + length].astype("<u4").tobytes()) != code[:4]:
            raise ValueError(f"block {i} is damaged")
    return ids
