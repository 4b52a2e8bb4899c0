"""Byte-aligned variable-length encoding with separate control bytes (Stream VByte; Lemire et al., 2018).

Each 32-bit integer is stored as its one to four low bytes in the data stream. Its length minus one is stored
as two bits in the control stream, four integers per byte, least significant bits first. Decoding is branchless:
a lookup table maps each control byte to the positions of its data within the 16 bytes of four integers.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 4

_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)
_GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control and data bytes. The input length must be a multiple of four."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::GROUP_SIZE] << 2 * i for i in range(GROUP_SIZE))
    return control, np.compress(
        _USED_BYTES.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`encode` back into unsigned 32-bit integers."""
    values = np.zeros(GROUP_SIZE * len(control), "<u4")
    values.view(np.uint8)[np.flatnonzero(_USED_BYTES.take(control, axis=0))] = data
    return values


def data_bytes(control: np.ndarray) -> np.ndarray:
    """Return the number of data bytes for each control byte."""
    return _GROUP_BYTES.take(control)
