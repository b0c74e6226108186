"""Arrays of numbers as compressed bytes, for columns that travel between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """The bytes of ``values``, compressed, behind their length."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def unpack_bytes(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """What ``pack`` was given, as one row of numbers of the type ``kind``."""
    return np.frombuffer(unpack_bytes(packed), kind)
