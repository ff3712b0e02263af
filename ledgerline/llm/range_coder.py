"""Compress token ids by context mixing and an adaptive range coder.

The chance of an id is a weighted sum of three predictions: the id last seen after the same
two ids, the id last seen after the same one, and the share of every id so far. How often a
prediction of the same standing was right decides its weight.

The ids are laid out in rows of ``STEPS``. The steps of one row depend on each other, so numpy
works on one step of all rows at once, and all rows learn from each other.
"""

from __future__ import annotations

import zlib

import numpy as np

STEPS = 256
IDS = 1 << 16
CONTEXTS = 1 << 18
# How often a prediction was right in a row, as far as it is counted.
SUREST = 3
REFRESH = 64
# Chances and shares are whole parts of these powers of two. Every id keeps a chance.
BITS, SHARE_BITS = 24, 20

TOP, BOTTOM, WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


class Coder:
    """The coding ranges of all rows: writes words of 16 bits, or reads them from ``words``."""

    def __init__(self, rows: int, words: np.ndarray | None = None):
        self.low, self.range = np.zeros(rows, np.uint64), np.full(rows, 2 ** 64 - 1, np.uint64)
        self.reading, self.code = words is not None, np.zeros(rows, np.uint64)
        self.words = np.zeros((rows, 3 * STEPS + 8), np.uint16) if words is None else words
        self.at = np.zeros(rows, np.int64)
        if self.reading:
            for _ in range(4):
                self._shift(np.arange(rows))

    def _shift(self, rows: np.ndarray) -> None:
        at = self.at[rows]
        if self.reading:  # damaged codes may ask for more words than there are
            at = np.minimum(at, self.words.shape[1] - 1)
            self.code[rows] = self.code[rows] << WORD | self.words[rows, at].astype(np.uint64)
        else:
            self.words[rows, at] = (self.low[rows] >> np.uint64(48)).astype(np.uint16)
        self.at[rows] = at + 1

    def value(self) -> np.ndarray:
        """Where the code lies in the range, in parts of 2 ** BITS."""
        value = (self.code - self.low) // (self.range >> np.uint64(BITS))
        return np.minimum(value, np.uint64((1 << BITS) - 1)).astype(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        part = self.range >> np.uint64(BITS)
        self.low += part * start.astype(np.uint64)
        self.range = part * size.astype(np.uint64)
        low, width, rows = self.low, self.range, np.arange(len(part))
        while True:
            settled = (low ^ (low + width)) < TOP
            due = np.flatnonzero(settled | (width < BOTTOM))
            if not len(due):
                return
            rows, low, width, settled = rows[due], low[due], width[due], settled[due]
            width = np.where(settled, width, (~low + np.uint64(1)) & (BOTTOM - np.uint64(1)))
            self._shift(rows)
            low, width = low << WORD, width << WORD
            self.low[rows], self.range[rows] = low, width

    def finish(self) -> None:
        for _ in range(4):
            self._shift(np.arange(len(self.low)))
            self.low <<= WORD


class Mixer:
    """Weights of the predictions and shares of the ids, as learned up to the last renewal."""

    def __init__(self, reading: bool):
        self.reading = reading
        self.seen = np.ones(IDS, np.int64)
        # For each standing of both predictions: how often neither, the one after one id, and that after two was right.
        self.right = np.ones((2 * (SUREST + 1) ** 2, 3), np.int64)
        self.renew()

    def renew(self) -> None:
        total = np.cumsum(self.seen)
        self.bounds = np.zeros(IDS + 1, np.int64)
        self.bounds[1:] = total * ((1 << SHARE_BITS) - IDS) // total[-1] + np.arange(1, IDS + 1)
        self.id_at = np.repeat(np.arange(IDS, dtype=np.uint16), np.diff(self.bounds)) if self.reading else None
        self.weights = self.right * ((1 << BITS) - (1 << SHARE_BITS)) // self.right.sum(1, keepdims=True)
        self.weights[:, 0] = (1 << BITS) - self.weights[:, 1:].sum(1)

    def share(self, weight: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The chance that all ids below these get by their shares."""
        return weight * self.bounds[ids] >> SHARE_BITS


def _run(coder: Coder, ids: np.ndarray) -> None:
    """Code ``ids`` (steps x rows), or fill it when the coder reads."""
    mixer = Mixer(coder.reading)
    # An id, and above its 16 bits how often it was right in a row.
    after_one, after_two = np.zeros(IDS, np.int64), np.zeros(CONTEXTS, np.int64)
    one, two = np.zeros(ids.shape[1], np.int64), np.zeros(ids.shape[1], np.int64)
    learned = 0
    for step in range(len(ids)):
        context = (one * 40503 ^ two * 2654435761) >> 7 & (CONTEXTS - 1)
        guess_one, guess_two = after_one[one], after_two[context]
        first, second = guess_one & (IDS - 1), guess_two & (IDS - 1)
        standing = ((first == second) * (SUREST + 1) + (guess_two >> 16)) * (SUREST + 1) + (guess_one >> 16)
        rest, weight_one, weight_two = mixer.weights[standing].T
        if coder.reading:
            # Take out what the predictions add to the chances; what is left is a place among the shares.
            place = coder.value()
            place -= np.clip(place - mixer.share(rest, first) - weight_two * (first > second), 0, weight_one)
            place -= np.clip(place - mixer.share(rest, second), 0, weight_two)
            ids[step] = mixer.id_at[((place + 1 << SHARE_BITS) - 1) // rest]
        actual = ids[step].astype(np.int64)
        right_one, right_two = actual == first, actual == second
        start = mixer.share(rest, actual) + weight_one * (actual > first) + weight_two * (actual > second)
        end = mixer.share(rest, actual + 1) + weight_one * (actual >= first) + weight_two * (actual >= second)
        coder.narrow(start, end - start)
        surer = lambda guess, known: np.minimum(guess + IDS, known + SUREST * IDS)
        after_one[one] = np.where(right_one, surer(guess_one, first), actual)
        after_two[context] = np.where(right_two, surer(guess_two, second), actual)
        mixer.right += np.bincount(3 * standing + np.where(right_two, 2, right_one), minlength=mixer.right.size).reshape(-1, 3)
        two, one = one, actual
        if step % REFRESH == REFRESH - 1 or step in (0, 1, 3, 7, 15, 31):
            mixer.seen += np.bincount(ids[learned:step + 1].ravel(), minlength=IDS)
            mixer.renew()
            learned = step + 1


def compress_ids(ids: np.ndarray) -> bytes:
    """Ids below 65,536: their number and checksum, then the number of words of each row, then the words."""
    if len(ids) and ids.max() >= IDS:
        raise ValueError(f"token ids must be below {IDS}")
    rows = -(-len(ids) // STEPS)
    table = np.zeros((rows, min(len(ids), STEPS)), np.uint32)
    table.ravel()[:len(ids)] = ids
    coder = Coder(rows)
    _run(coder, np.ascontiguousarray(table.T))
    coder.finish()
    words = coder.words[np.arange(coder.words.shape[1]) < coder.at[:, None]]
    head = np.array([len(ids), zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
    return head.tobytes() + coder.at.astype("<u2").tobytes() + words.astype("<u2").tobytes()


def expand_ids(data: bytes) -> np.ndarray:
    """The ids back; ``ValueError`` when they do not match their checksum."""
    n, check = (int(x) for x in np.frombuffer(data, "<u4", 2))
    if not n:
        return np.zeros(0, np.uint32)
    rows = -(-n // STEPS)
    sizes = np.frombuffer(data, "<u2", rows, 8).astype(np.int64)
    words = np.zeros((rows, int(sizes.max()) + 1), np.uint16)
    words[np.arange(words.shape[1]) < sizes[:, None]] = np.frombuffer(data, "<u2", -1, 8 + 2 * rows)
    table = np.zeros((min(n, STEPS), rows), np.uint32)
    _run(Coder(rows, words), table)
    ids = table.T.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("token ids do not match their checksum")
    return ids
