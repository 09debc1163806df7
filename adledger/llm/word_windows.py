"""Words of many texts at once, and runs of neighbouring words sent through a shuffle in packed form.

A word is known by a hash of 63 bits. Windows are rows of such hashes, equal
ones combined before they leave a task, with a number that says how many
there were. On the way frequent words go by their rank, which takes less room.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard

from adledger.llm.hashing import Substrings, mixed

BLOCK_BYTES = 2_000_000
# So many windows are packed together.
PACKED_WINDOWS = 1_000_000
# Stands where a window has no word. Words have this bit set in their hash; smaller numbers are ranks.
NOTHING = np.uint64(0)
WORD = np.uint64(2**63)


def byte_table(blanks: bytes, breaks: bytes = b"") -> bytes:
    """What each byte of a text counts as: A to Z as small letters, ``blanks`` as a blank and ``breaks`` as a line break."""
    table = bytearray(range(256)).lower()
    for byte in blanks:
        table[byte] = 32
    for byte in breaks:
        table[byte] = 10
    return bytes(table)


class Words:
    """The words of ``texts`` in order: ``hashes``, the text each is ``of``, and the ``piece`` between breaks it lies in."""

    def __init__(self, texts: list[bytes], table: bytes):
        self.content = b"\n".join(texts).translate(table)
        letters = np.frombuffer(self.content, np.uint8)
        inside = np.zeros(len(letters) + 2, np.int8)
        inside[1:-1] = (letters != 32) & (letters != 10)
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = Substrings(letters)(self.starts, self.ends) | WORD
        self.of = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.starts, side="right")
        self.piece = np.searchsorted(np.flatnonzero(letters == 10), self.starts)

    def text(self, i: int) -> str:
        return self.content[self.starts[i] : self.ends[i]].decode("utf-8", "replace")


def counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes, the first place of each and how often it occurs."""
    return np.unique(hashes, return_index=True, return_counts=True)


def prefix_hashes(columns: list[np.ndarray], length: int) -> np.ndarray:
    """One hash for the first ``length`` words of each window."""
    out = mixed(columns[0])
    for column in columns[1:length]:
        out = mixed(out * np.uint64(3) + column)
    return out


def _ranked(column: np.ndarray) -> tuple[np.ndarray, int]:
    """The place of each value among the different ones of ``column``, and how many these are."""
    order = np.argsort(column)
    along = column[order]
    places = np.empty(len(column), np.uint64)
    fresh = np.concatenate([[0], along[1:] != along[:-1]])
    places[order] = np.cumsum(fresh)
    return places, int(fresh.sum()) + 1


def in_order(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by ``keys``, the first counting most, and where in it other rows begin.

    The keys' places make up one number, so that rows are sorted by numbers and not key by key.
    """
    joined, size = _ranked(keys[0])
    for key in keys[1:]:
        places, different = _ranked(key)
        if size * different >= 2**64:
            joined, size = _ranked(joined)
        joined, size = joined * np.uint64(different) + places, size * different
    order = np.argsort(joined)
    along = joined[order]
    return order, np.flatnonzero(np.concatenate([[True], along[1:] != along[:-1]]))


def combined(columns: list[np.ndarray], times: np.ndarray, first: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray, np.ndarray | None]:
    """Windows in order, by ``first`` if given and then by their words, with equal ones added up."""
    if not len(times):
        return columns, times, first
    order, at = in_order(columns if first is None else [first, *columns])
    kept = order[at]
    return [c[kept] for c in columns], np.add.reduceat(times[order].astype(np.int64), at), None if first is None else first[kept]


class Ranks:
    """Small numbers for the words given by hash, most frequent first; other words keep their hash."""

    def __init__(self, by_frequency: np.ndarray):
        self.hashes = np.concatenate([[NOTHING], by_frequency]).astype(np.uint64)
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]

    def known(self, hashes: np.ndarray) -> np.ndarray:
        return self.sorted[np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)] == hashes

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at].astype(np.uint64), hashes)

    def restore(self, shortened: np.ndarray) -> np.ndarray:
        return np.where(shortened < WORD, self.hashes[np.minimum(shortened, len(self.hashes) - 1)], shortened)


def packed(columns: list[np.ndarray], times: np.ndarray, route: np.ndarray) -> pd.DataFrame:
    """Windows as one ``packed`` value for each ``route``, equal windows combined."""
    columns, times, route = combined(columns, times, route)
    if not len(route):
        return pd.DataFrame({"route": np.zeros(0, np.int64), "packed": []})
    at = np.flatnonzero(np.concatenate([[True], route[1:] != route[:-1]]))
    compress = zstandard.ZstdCompressor(level=1).compress
    table = np.stack([*columns, times.astype(np.uint64)])
    # Bytes of the same weight lie together, so that those of small numbers vanish.
    values = [
        compress(np.ascontiguousarray(table[:, start:end]).view(np.uint8).reshape(len(table), -1, 8).transpose(0, 2, 1).tobytes())
        for start, end in zip(at, np.append(at[1:], len(route)), strict=True)
    ]
    return pd.DataFrame({"route": route[at].astype(np.int64), "packed": values})


def packs(parts: Iterable[tuple[str, list[np.ndarray], np.ndarray]]) -> Iterator[tuple[str, pd.DataFrame]]:
    """Windows from many blocks, given with a label and their routes, packed by label; few large packs take less room."""
    held: dict[str, list[list[np.ndarray]]] = {}
    size = 0

    def release() -> Iterator[tuple[str, pd.DataFrame]]:
        for label in list(held):
            *columns, route = (np.concatenate(column) for column in zip(*held.pop(label), strict=True))
            yield label, packed(columns, np.ones(len(route), np.int64), route)

    for label, columns, route in parts:
        held.setdefault(label, []).append([*columns, route])
        size += len(route)
        if size >= PACKED_WINDOWS:
            yield from release()
            size = 0
    yield from release()


def unpacked(values: Iterable[bytes], width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The windows of ``width`` words in packed ``values``, and how often each occurs."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(expand(value), np.uint8).reshape(width + 1, 8, -1).transpose(0, 2, 1) for value in values]
    parts = [np.ascontiguousarray(part).view(np.uint64)[:, :, 0] for part in parts] or [np.zeros((width + 1, 0), np.uint64)]
    return [np.concatenate([p[i] for p in parts]) for i in range(width)], np.concatenate([p[width] for p in parts]).view(np.int64)
