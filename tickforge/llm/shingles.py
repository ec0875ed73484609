"""Word and character shingles of whole Arrow text columns, hashed with NumPy.

Everything works on the UTF-8 bytes of many rows at once.  A position's prefix
sum of ``byte value * base**position`` gives the hash of any byte range as one
difference, so cost follows the number of bytes, whatever the words look like.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SLICE_BYTES = 1_000_000
CACHED = 32_768

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_RANDOM = np.random.default_rng(11).integers(1, 2**63, 512, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # glibc keeps what NumPy frees; other libraries have no such call


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((BASE, INVERSE)):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            _powers[k] = np.cumprod(values, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
    release()


def release() -> None:
    """Give freed memory back to the system, as workers stay for later stages and share their executor's limit."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and each row's bounds in them; nulls count as empty."""
    kind = pa.large_binary()
    column = pc.fill_null(column.cast(pa.large_string()) if pa.types.is_string(column.type) else column, "")
    column = pa.concat_arrays([column]).cast(kind)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]: bounds[-1]]
    return data, bounds - bounds[0]


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``range_hash`` takes the hash of any byte range."""
    table = _RANDOM[_LOWER if lower else _BYTES]
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(len(data) + 1)[0][:-1], out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal bytes have equal hashes wherever they lie."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space), row after row, and each row's bounds in them."""
    data, bounds = text_bytes(column)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[full] = inside[full]
    last[full[1:] - 1] = inside[full[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return range_hash(prefix_sums(data, lower), start, end), np.searchsorted(start, bounds)


def runs(column: pa.Array, kinds: np.ndarray, lower: bool) -> tuple[np.ndarray, ...]:
    """Runs of bytes of one kind (``kinds`` by byte value, 0 for none): prefix sums, starts, ends and rows' bounds."""
    data, bounds = text_bytes(column)
    kind = kinds[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(data)).astype(np.int64)
    keep = kind[start] > 0
    return prefix_sums(data, lower), start[keep], end[keep], np.searchsorted(start[keep], bounds)


def word_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles of each row, ascending, and each row's bounds in them.

    Words are compared without regard to the case of A-Z.  A row with fewer
    words has one shingle, its whole sequence; a row without words has none.
    """
    word, bounds = words(column)
    return distinct(*grams(word, bounds, size))


def grams(word: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` neighbouring items within each row; a shorter row gives one run."""
    count = np.diff(bounds)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(bounds[:-1] - out[:-1], made) + np.arange(out[-1])
    length = np.repeat(np.minimum(count, size), made)
    value = length.astype(np.uint64) * _RANDOM[300]
    for k in range(size):
        if len(word):
            part = word[np.minimum(start + k, len(word) - 1)] * _RANDOM[256 + k]
            value += part if (length > k).all() else np.where(length > k, part, np.uint64(0))
    return mixed(value), out


def distinct(value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats."""
    value = value.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a > 1:
            value[a:b].sort()
    keep = np.ones(len(value), bool)
    keep[1:] = value[1:] != value[:-1]
    keep[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    return value[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def set_keys(value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys for each row's set; equal sets have equal keys, in whatever order they are held."""
    total = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (mixed(value), mixed(value ^ _RANDOM[301]))]
    return tuple((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in total)


def minwise(value: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` independent minwise values of each row's set, as a matrix; rows without a set have the largest."""
    out = np.full((len(bounds) - 1, count), 2**32 - 1, np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        short, start = (value >> np.uint64(32)).astype(np.uint32), bounds[:-1][full]
        seeds = np.random.default_rng(5).integers(0, 2**32, (count, 2), dtype=np.uint32) | np.uint32(1)
        cuts = np.unique(np.searchsorted(start, np.arange(0, len(short) + CACHED, CACHED)))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):  # runs of rows that stay in the cache
            part = short[start[low]: start[high] if high < len(start) else len(short)]
            turned, at = np.empty_like(part), start[low:high] - start[low]
            for k, (a, b) in enumerate(seeds):
                np.bitwise_xor(part, b, out=turned)
                np.multiply(turned, a, out=turned)
                out[full[low:high], k] = np.minimum.reduceat(turned, at)
    return out


def jaccard(left: pa.Array, right: pa.Array, names: tuple[np.ndarray, np.ndarray], shingled) -> tuple[np.ndarray, ...]:
    """Sizes of intersection and union of the sets that ``shingled`` makes of two text columns, row by row.

    ``names`` identify the texts of both columns; each is shingled once,
    however many rows it is in.
    """
    _, first, place = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    value, bounds = shingled(pa.concat_arrays([left, right]).take(pa.array(first)))
    size, n = np.diff(bounds), len(left)
    a, b = place[:n], place[n:]
    same = np.zeros(n, np.int64)
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        if size[x] and size[y]:
            x, y = (x, y) if size[x] >= size[y] else (y, x)
            big, few = value[bounds[x]:bounds[x + 1]], value[bounds[y]:bounds[y + 1]]
            same[k] = np.count_nonzero(big.take(big.searchsorted(few), mode="clip") == few)
    return same, size[a] + size[b] - same


def sketch_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Sketches, stored as bytes, as one row of minwise values each."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint32).reshape(len(rows), -1)


def close(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches agree in so many places that a similarity of ``percent`` is possible (4 standard errors)."""
    limit = percent / 100
    return (left == right).mean(axis=1) >= limit - 4 * (limit * (1 - limit) / left.shape[1]) ** 0.5
