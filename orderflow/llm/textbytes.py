"""Texts of an Arrow column as numpy byte arrays, without copying them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each text starts and the last ends.

    A null has no bytes.
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), bounds


def byte_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    if len(texts):
        data, bounds = buffer_of(texts)
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield data[start:stop]
