"""Pack many small values of one dtype into a few binary packets to reduce the number of shuffled rows.

Packets use a byte-stream-split layout: bytes of equal significance are stored together, which improves shuffle
compression. Packing and unpacking are both vectorized, with no Python loop over packets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.arrays import lengths_to_offsets


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive segments of the given `lengths` and encode each as one packet."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32))
    byte_planes = np.frombuffer(values, np.uint8).reshape(-1, values.itemsize).T
    parts = [
        pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets, pa.py_buffer(p.copy())]
        )
        for p in byte_planes
    ]
    return pc.binary_join_element_wise(*parts, b"")


def unpack(packets: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all packets and the number of values in each packet."""
    lengths = pc.binary_length(packets).to_numpy() // dtype.itemsize
    if not lengths.any():
        return np.zeros(0, dtype), lengths
    packet_list = pa.LargeListArray.from_arrays(
        [0, len(packets)], packets.cast(pa.large_binary()).combine_chunks()
    )
    data = np.frombuffer(
        pc.binary_join(packet_list, pa.scalar(b"", pa.large_binary()))[0].as_buffer(),
        np.uint8,
    )

    offsets = lengths_to_offsets(lengths)
    strides = np.repeat(lengths, lengths)
    byte_indices = np.repeat(offsets[:-1] * (dtype.itemsize - 1), lengths)
    byte_indices += np.arange(len(byte_indices))
    value_bytes = np.empty((len(byte_indices), dtype.itemsize), np.uint8)
    for plane in range(dtype.itemsize):
        value_bytes[:, plane] = data.take(byte_indices)
        byte_indices += strides
    return value_bytes.view(dtype).ravel(), lengths


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))
