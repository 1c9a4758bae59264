"""Vectorized patched frame-of-reference (PFOR) codec for unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A 128-value block is::

    minimum u32 | width u8 | exceptions u8 | patch bytes u8
    one 16-byte bit plane for each of the low `width` bits of (value - minimum)
    for each exception: its position u8, then its high bits in `patch bytes` bytes

The bit width is chosen from a percentile of the block, so a few outliers do not inflate it.
All fields are little-endian.
"""

import numpy as np

from clientela.llm.scanning import lengths_to_bounds, distinct, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def encode(
    values: np.ndarray, percentile: int = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return encoded blocks and their byte boundaries, padding the last block with the last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    headers["width"] = _bit_lengths(
        sorted_blocks[:, (BLOCK_SIZE - 1) * percentile // 100]
    )
    headers["patch"] = (_bit_lengths(sorted_blocks[:, -1]) - headers["width"] + 7) // 8
    high_bits = blocks >> headers["width"][:, None]
    block_indices, positions = np.nonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))

    bounds = lengths_to_bounds(
        _exception_list_offsets(headers) + _exception_list_sizes(headers)
    )
    out = np.empty(bounds[-1], np.uint8)
    out[_span_indices(bounds[:-1], HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width in distinct(headers["width"]).tolist():
        selected = headers["width"] == width
        group = blocks[selected]
        planes = np.empty((len(group), width, PLANE_BYTES), np.uint8)
        for bit in range(width):
            is_set = (group & (1 << bit)).astype(bool)
            planes[:, bit] = np.packbits(is_set, bitorder="little").reshape(
                -1, PLANE_BYTES
            )
        spans = _span_indices(
            bounds[:-1][selected] + HEADER_DTYPE.itemsize, width * PLANE_BYTES
        )
        out[spans] = planes.reshape(spans.shape)
    patches = high_bits[block_indices, positions].astype("<u8") << 8 | positions.astype(
        "<u8"
    )
    spans, is_used = _exception_list_layout(headers, bounds[:-1], block_indices)
    out[spans] = patches.view(np.uint8).reshape(-1, 8)[is_used]
    return out.tobytes(), bounds


def decode(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``, including any padding."""
    buffer = np.frombuffer(data, np.uint8)
    headers = (
        buffer[_span_indices(starts, HEADER_DTYPE.itemsize)].ravel().view(HEADER_DTYPE)
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in distinct(headers["width"]).tolist():
        selected = np.flatnonzero(headers["width"] == width)
        planes = buffer[
            _span_indices(starts[selected] + HEADER_DTYPE.itemsize, width * PLANE_BYTES)
        ]
        planes = planes.reshape(len(selected), width, PLANE_BYTES)
        group = np.zeros(len(selected) * BLOCK_SIZE, np.uint32)
        for bit in reversed(range(width)):
            group <<= 1
            group |= np.unpackbits(planes[:, bit], bitorder="little")
        blocks[selected] = group.reshape(-1, BLOCK_SIZE)

    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    spans, is_used = _exception_list_layout(headers, starts, block_indices)
    patch_bytes = np.zeros((len(block_indices), 8), np.uint8)
    patch_bytes[is_used] = buffer[spans]
    patches = patch_bytes.ravel().view("<u8")
    blocks[block_indices, patches & 0xFF] |= (
        patches >> 8 << headers["width"][block_indices]
    ).astype(np.uint32)
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _exception_list_offsets(headers: np.ndarray) -> np.ndarray:
    return HEADER_DTYPE.itemsize + PLANE_BYTES * headers["width"].astype(np.int64)


def _exception_list_sizes(headers: np.ndarray) -> np.ndarray:
    return headers["exceptions"].astype(np.int64) * (1 + headers["patch"])


def _exception_list_layout(
    headers: np.ndarray, starts: np.ndarray, block_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exception lists' byte indices and a mask of the bytes stored per 8-byte patch."""
    spans = concat_ranges(
        starts + _exception_list_offsets(headers), _exception_list_sizes(headers)
    )
    return spans, np.arange(8) <= headers["patch"][block_indices, None]
