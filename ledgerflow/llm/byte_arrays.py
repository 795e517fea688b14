"""Texts as arrays of bytes, and compact blocks of arrays for shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KINDS = {np.dtype(kind).num: kind for kind in ("uint8", "uint16", "uint32", "uint64", "int32", "int64")}


def byte_slices(
    column: pa.Array, size: int, overlap: int = 0, breaks: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of a string column in chunks of about ``size`` bytes, whatever the length of a text.

    Gives (bytes, ends of the pieces in them, row of each piece, its start in the row's text).  Long texts
    are cut into pieces that share ``overlap`` bytes.  ``breaks`` tells which of the 256 bytes a text may be
    cut after; a piece grows until one comes.  Nulls are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.array([], dtype=np.uint8)
    pieces: list[tuple[int, int, int]] = []
    total = 0

    def chunk():
        ends = np.cumsum([end - start for _, start, end in pieces])
        rows = np.array([row for row, _, _ in pieces])
        starts = np.array([start - offsets[row] for row, start, _ in pieces])
        return np.concatenate([data[start:end] for _, start, end in pieces]), ends, rows, starts

    for row in range(len(column)):
        start, end = int(offsets[row]), int(offsets[row + 1])
        while start < end:
            stop = min(end, start + size + overlap)
            while breaks is not None and stop < end and not breaks[data[stop - 1]]:
                ahead = np.flatnonzero(breaks[data[stop : stop + size]])
                stop = min(end, stop + (int(ahead[0]) + 1 if len(ahead) else size))
            pieces.append((row, start, stop))
            total += stop - start
            start = end if stop == end else stop - overlap
            if total >= size:
                yield chunk()
                pieces, total = [], 0
    if pieces:
        yield chunk()


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=3)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed block; bytes of equal weight lie together, which compresses better."""
    head = np.array([len(arrays), *(x for a in arrays for x in (a.dtype.num, len(a)))], dtype=np.int64).tobytes()
    body = b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays)
    sizes = np.array([len(body)], dtype=np.int64).tobytes()
    return sizes + head + _codec().compress(body, asbytes=True) if body else sizes + head


def unpack(block: bytes) -> list[np.ndarray]:
    """The arrays of a packed block."""
    total, count = np.frombuffer(block, dtype=np.int64, count=2)
    head = np.frombuffer(block, dtype=np.int64, count=2 * count, offset=16).reshape(-1, 2)
    body = _codec().decompress(block[16 + 16 * count :], int(total), asbytes=True) if total else b""
    out, at = [], 0
    for number, length in head:
        kind = np.dtype(_KINDS[int(number)])
        size = int(length) * kind.itemsize
        planes = np.frombuffer(body, dtype=np.uint8, count=size, offset=at).reshape(kind.itemsize, -1)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += size
    return out
