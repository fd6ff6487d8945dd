"""Executor-side conversions between Arrow columns and NumPy matrices."""

import io

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert an ``array<double>`` column of equal-length, non-null vectors to a matrix with one row per vector."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        return np.concatenate(
            [to_matrix(chunk) for chunk in vectors.chunks if len(chunk)]
        )
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary value to avoid per-element overhead in Spark."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(packed), []
    while buffer.tell() < len(packed):
        arrays.append(np.load(buffer))
    return arrays


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length 1-D arrays into one binary value, grouping bytes by significance (byte shuffle)."""
    planes = b"".join(
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in columns
    )
    header = " ".join([str(len(columns[0])), *(column.dtype.str for column in columns)])
    return f"{header}\n".encode() + pa.compress(planes, "zstd", asbytes=True)


def decompress(packed: bytes) -> list[np.ndarray]:
    header, body = packed.split(b"\n", 1)
    length, *dtype_names = header.decode().split()
    dtypes = [np.dtype(name) for name in dtype_names]
    ends = np.cumsum([dtype.itemsize for dtype in dtypes])
    planes = np.frombuffer(
        pa.decompress(body, int(length) * ends[-1], "zstd"), np.uint8
    ).reshape(ends[-1], -1)
    return [
        np.stack(chunk, axis=1).view(dtype).ravel()
        for chunk, dtype in zip(np.split(planes, ends), dtypes)
    ]


def pack_quantized(matrix: np.ndarray, step: float) -> bytes:
    """Quantize a matrix to integer multiples of ``step`` and compress it.

    If ``step`` is too small to save space, the values are stored losslessly.
    """
    values = matrix.ravel()
    if np.abs(values).max() >= step * 2**52:
        return compress_columns(values)
    quantized = np.rint(values / step).astype(np.int64)
    # ZigZag encoding moves the sign to the lowest bit, so small negative numbers also have zero high bytes.
    encoded = (quantized << 1) ^ (quantized >> 63)
    return compress_columns(encoded.astype(np.min_scalar_type(encoded.max())))


def unpack_quantized(packed: bytes, step: float, n_cols: int) -> np.ndarray:
    [values] = decompress(packed)
    if values.dtype.kind == "u":
        values = ((values >> 1) ^ -(values & 1)).view(
            f"i{values.itemsize}"
        ) * np.float64(step)
    return values.reshape(-1, n_cols)
