"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128, as residuals relative to the block minimum. Each block bit-packs its
residuals at the bit width needed for a given percentile of them. Wider residuals are exceptions, whose
high bits are stored after the packed data. All fields are little-endian:

    minimum              4 bytes
    width                1 byte, the bit width
    exceptions           1 byte, the exception count
    exception size       1 byte, the bytes per exception
    low bits             one 16-byte bit plane (that bit of all 128 residuals) per bit of width, lowest first
    exception positions  1 byte each
    high bits            exception size bytes each

The last block is padded with its own minimum. Encoding and decoding are vectorized across blocks: each
block is a row of a matrix sized for the widest block, and a mask marks the bytes it uses.
"""

import math

import numpy as np

from lacuna.llm.batches import sizes_to_offsets

BLOCK_SIZE = 128
_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_size", "u1"),
    ]
)
_PLANE_BYTES, _NUMBER_BYTES = BLOCK_SIZE // 8, 4


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the start offset of each block."""
    last_block = values[(len(values) - 1) // BLOCK_SIZE * BLOCK_SIZE :]
    blocks = (
        np.append(values, np.full(-len(values) % BLOCK_SIZE, last_block.min()))
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    residuals = blocks - headers["minimum"][:, None]
    percentile_rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1)
    headers["width"] = _bit_length(np.sort(residuals, axis=1)[:, percentile_rank - 1])
    overflow = residuals >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(overflow, axis=1)
    headers["exception_size"] = (_bit_length(overflow.max(axis=1)) + 7) // 8

    field_masks = _build_field_masks(headers)
    low_bits = np.zeros((len(blocks), headers["width"].max(), _PLANE_BYTES), np.uint8)
    for bit in range(low_bits.shape[1]):
        low_bits[:, bit] = np.packbits(
            residuals & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
    exception_mask = field_masks[2]
    positions = np.zeros(exception_mask.shape, np.uint8)
    high_bits = np.zeros(exception_mask.shape, "<u4")
    rows, columns = np.nonzero(overflow)
    positions[exception_mask], high_bits[exception_mask] = (
        columns,
        overflow[rows, columns],
    )
    fields = [
        field.view(np.uint8).reshape(len(blocks), -1)
        for field in (headers, low_bits, positions, high_bits)
    ]
    mask = np.hstack(field_masks)
    return (
        np.hstack(fields)[mask].tobytes(),
        sizes_to_offsets(np.count_nonzero(mask, axis=1))[:-1],
    )


def decode_range(
    encoded: bytes, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values at indices ``[start, stop)``, reading only the blocks that contain them."""
    if start >= stop:
        return np.zeros(0, np.uint32)
    first_block = start // BLOCK_SIZE
    end_block = -(-stop // BLOCK_SIZE)
    data = np.frombuffer(encoded, np.uint8)
    bounds = np.append(block_offsets, len(data))[first_block : end_block + 1]
    headers = (
        data[bounds[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )

    field_masks = _build_field_masks(headers)
    mask = np.hstack(field_masks)
    matrix = np.zeros(mask.shape, np.uint8)
    matrix[mask] = data[bounds[0] : bounds[-1]]
    _, low_bits, positions, high_bits = np.hsplit(
        matrix, np.cumsum([field.shape[1] for field in field_masks[:-1]])
    )
    residuals = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in range(headers["width"].max()):
        plane = low_bits[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
        residuals |= (
            np.unpackbits(plane, axis=1, bitorder="little").astype(np.uint32) << bit
        )
    exception_mask = field_masks[2]
    rows = np.nonzero(exception_mask)[0]
    residuals[rows, positions[exception_mask]] |= (
        high_bits.copy().view("<u4")[exception_mask] << headers["width"][rows]
    )
    return (residuals + headers["minimum"][:, None]).ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _build_field_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return masks of the bytes each block uses for its header, low bits, exception positions and high bits."""

    def prefix_mask(lengths: np.ndarray, max_length: int) -> np.ndarray:
        return np.arange(max_length) < lengths[:, None]

    plane_mask = prefix_mask(headers["width"], headers["width"].max())
    exception_mask = prefix_mask(headers["exceptions"], headers["exceptions"].max())
    high_byte_mask = (
        exception_mask[:, :, None]
        & prefix_mask(headers["exception_size"], _NUMBER_BYTES)[:, None, :]
    )
    header_mask = np.ones((len(headers), _HEADER_DTYPE.itemsize), bool)
    return [
        header_mask,
        plane_mask.repeat(_PLANE_BYTES, axis=1),
        exception_mask,
        high_byte_mask.reshape(len(headers), -1),
    ]
