"""Open the variables of a NetCDF file so that individual horizontal slabs can be read.

Classic files store plain arrays after a short header and are read here by byte range. NetCDF-4 files
are HDF5 and require the optional ``h5netcdf`` package on the executors.
"""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

try:
    import h5netcdf
except ImportError:
    h5netcdf = None

# NumPy dtypes by NetCDF classic type code.
_NETCDF_DTYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}


@dataclass
class Variable:
    """A lazily read array in a NetCDF classic file. Indexing its leading dimensions reads that subarray."""

    stream: BinaryIO
    dimensions: tuple[str, ...]
    shape: tuple[int, ...]
    attrs: dict[str, np.ndarray]
    dtype: np.dtype
    begin: int
    strides: list[int]

    @property
    def end(self) -> int:
        """The byte offset just past the last value."""
        return (
            self.begin
            + int(np.dot(np.subtract(self.shape, 1), self.strides))
            + self.dtype.itemsize
        )

    def __getitem__(self, indices: tuple[int, ...]) -> np.ndarray:
        slice_shape = self.shape[len(indices) :]
        if (
            slice_shape
            and self.strides[len(indices)]
            != math.prod(slice_shape[1:]) * self.dtype.itemsize
        ):
            return np.array(
                [self[(*indices, record)] for record in range(slice_shape[0])]
            )
        self.stream.seek(
            self.begin
            + sum(index * stride for index, stride in zip(indices, self.strides))
        )
        return np.frombuffer(
            self.stream.read(math.prod(slice_shape) * self.dtype.itemsize), self.dtype
        ).reshape(slice_shape)


def _parse_classic_variables(
    stream: BinaryIO, offset_dtype: str
) -> dict[str, Variable]:
    def read_array(dtype: str, count: int = 1) -> np.ndarray:
        size = np.dtype(dtype).itemsize * count
        return np.frombuffer(stream.read(size + -size % 4), dtype, count)

    def read_int(dtype: str = ">u4") -> int:
        return int(read_array(dtype)[0])

    def read_list_range() -> range:
        return range(read_array(">u4", 2)[1])

    def read_name() -> str:
        return read_array("S1", read_int()).tobytes().decode()

    def read_attrs() -> dict[str, np.ndarray]:
        return {
            read_name(): read_array(_NETCDF_DTYPES[read_int()], read_int())
            for _ in read_list_range()
        }

    record_count = read_int()
    dimensions = [(read_name(), read_int()) for _ in read_list_range()]
    read_attrs()
    variables, record_var_strides = {}, []
    for _ in read_list_range():
        var_name, axes = read_name(), [
            dimensions[dim_id] for dim_id in read_array(">u4", read_int())
        ]
        attrs, dtype, _size, begin = (
            read_attrs(),
            np.dtype(_NETCDF_DTYPES[read_int()]),
            read_int(),
            read_int(offset_dtype),
        )
        shape = tuple(length or record_count for _, length in axes)
        strides = [
            math.prod(shape[i + 1 :]) * dtype.itemsize for i in range(len(shape))
        ]
        variables[var_name] = Variable(
            stream, tuple(axis for axis, _ in axes), shape, attrs, dtype, begin, strides
        )
        if axes and axes[0][1] == 0:
            record_var_strides.append(strides)
    # Record variables (those along the unlimited dimension) are interleaved, each padded to a four-byte boundary.
    if len(record_var_strides) > 1:
        record_size = sum(
            strides[0] + -strides[0] % 4 for strides in record_var_strides
        )
        for strides in record_var_strides:
            strides[0] = record_size
    if stream.seek(0, os.SEEK_END) < max(
        (variable.end for variable in variables.values()), default=0
    ):
        raise ValueError("The file is cut off.")
    return variables


@contextmanager
def open_variables(stream: BinaryIO) -> Iterator[Mapping[str, Variable]]:
    """Yield a file's variables by name, without reading their values."""
    magic = stream.read(4)
    if magic in (b"CDF\x01", b"CDF\x02"):
        yield _parse_classic_variables(stream, ">u4" if magic[3] == 1 else ">u8")
    elif magic != b"\x89HDF":
        raise ValueError("This is not a NetCDF file.")
    elif h5netcdf is None:
        raise ImportError(
            "Reading NetCDF-4 needs the h5netcdf package on every executor."
        )
    else:
        stream.seek(0)
        with h5netcdf.File(stream, "r") as file:
            yield file.variables
