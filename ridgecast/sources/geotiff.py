"""Read windows of a single-band GeoTIFF in geographic coordinates, fetching only the intersecting blocks.

Only the formats used for elevation tiles are supported: stripped or tiled TIFF, uncompressed or Deflate-compressed.
"""

import os
import zlib
from typing import BinaryIO

import numpy as np

# TIFF field types and tags, followed by the GeoTIFF tags and the de facto standard GDAL_NODATA tag.
_FIELD_TYPES = {1: "u1", 2: "S1", 3: "u2", 4: "u4", 12: "f8"}
_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "block_height",
    279: "sizes",
    317: "predictor",
    322: "block_width",
    323: "block_height",
    324: "offsets",
    325: "sizes",
    339: "sample_format",
    33550: "pixel_scale",
    33922: "tie_point",
    34735: "geo_keys",
    42113: "void",
}
_PLAIN, _DEFLATE = 1, (8, 32946)
_DIFFERENCED_VALUES, _DIFFERENCED_BYTES = 2, 3
_MODEL_KEY, _GEOGRAPHIC = 1024, 2
_RASTER_KEY, _PIXEL_IS_POINT = 1025, 2


class GeoTiff:
    """Reader for a file's first image. ``north``, ``west`` is the top-left pixel centre; ``void`` is the nodata value."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._order = {b"II*\0": "<", b"MM\0*": ">"}.get(stream.read(4))
        if self._order is None:
            raise ValueError("This is not a TIFF file of under 4 GB.")
        self._tags = self._read_tags(int(self._values(4, "u4")[0]))
        geo_keys = {
            key: value
            for key, _, _, value in self._tags["geo_keys"].reshape(-1, 4)[1:].tolist()
        }
        if geo_keys.get(_MODEL_KEY) != _GEOGRAPHIC or self._tag("bands", 1) != 1:
            raise ValueError(
                "An elevation tile has one band, in degrees of latitude and longitude."
            )
        if self._tag("compression", _PLAIN) not in (_PLAIN, *_DEFLATE):
            raise ValueError("Only plain and deflated TIFF files can be read.")
        if (
            stream.seek(0, os.SEEK_END)
            < (self._tags["offsets"].astype(np.int64) + self._tags["sizes"]).max()
        ):
            raise ValueError("The file is cut off.")
        self.height, self.width = int(self._tags["height"][0]), int(
            self._tags["width"][0]
        )
        self.dlon, self.dlat = self._tags["pixel_scale"][:2].tolist()
        col, row, _, lon, lat = self._tags["tie_point"][:5].tolist()
        centre_offset = 0 if geo_keys.get(_RASTER_KEY) == _PIXEL_IS_POINT else 0.5
        self.north, self.west = (
            lat + (row - centre_offset) * self.dlat,
            lon - (col - centre_offset) * self.dlon,
        )
        self.void = (
            float(self._tags["void"].tobytes().rstrip(b"\0"))
            if "void" in self._tags
            else None
        )

    def _values(self, offset: int, dtype: str, count: int = 1) -> np.ndarray:
        self._stream.seek(offset)
        return np.frombuffer(
            self._stream.read(np.dtype(dtype).itemsize * count),
            self._order + dtype,
            count,
        )

    def _read_tags(self, ifd_offset: int) -> dict[str, np.ndarray]:
        tags = {}
        entries = self._values(
            ifd_offset + 2, "u2", 6 * int(self._values(ifd_offset, "u2")[0])
        ).reshape(-1, 6)
        for entry in entries:
            if entry[0] in _TAGS:
                dtype, (_, count, offset) = (
                    _FIELD_TYPES[entry[1]],
                    entry.view(f"{self._order}u4").tolist(),
                )
                if np.dtype(dtype).itemsize * count <= 4:
                    tags[_TAGS[entry[0]]] = entry[4:].view(self._order + dtype)[:count]
                else:
                    tags[_TAGS[entry[0]]] = self._values(offset, dtype, count)
        return tags

    def _tag(self, name: str, default: int) -> int:
        return int(self._tags.get(name, [default])[0])

    def _block(self, index: int, width: int) -> np.ndarray:
        data = self._values(
            int(self._tags["offsets"][index]), "u1", int(self._tags["sizes"][index])
        )
        if self._tag("compression", _PLAIN) in _DEFLATE:
            data = np.frombuffer(zlib.decompress(data), np.uint8)
        itemsize = self._tag("bits", 8) // 8
        predictor = self._tag("predictor", 1)
        dtype = f"{'uif'[self._tag('sample_format', 1) - 1]}{itemsize}"
        if predictor == _DIFFERENCED_BYTES:
            byte_planes = (
                data.reshape(-1, itemsize * width)
                .cumsum(axis=1, dtype=np.uint8)
                .reshape(-1, itemsize, width)
            )
            return byte_planes.transpose(0, 2, 1).copy().view(f">{dtype}")[..., 0]
        if predictor == _DIFFERENCED_VALUES:
            return (
                data.view(f"{self._order}u{itemsize}")
                .reshape(-1, width)
                .cumsum(axis=1, dtype=f"u{itemsize}")
                .view(dtype)
            )
        return data.view(self._order + dtype).reshape(-1, width)

    def window(self, top: int, left: int, ny: int, nx: int) -> np.ndarray:
        """Read a window of pixels as float32, leaving nodata values unmasked."""
        block_height = min(self._tag("block_height", self.height), self.height)
        block_width = self._tag("block_width", self.width)
        block_rows = range(top // block_height, (top + ny - 1) // block_height + 1)
        block_cols = range(left // block_width, (left + nx - 1) // block_width + 1)
        blocks_per_row = -(-self.width // block_width)
        mosaic = np.block(
            [
                [
                    self._block(row * blocks_per_row + col, block_width)
                    for col in block_cols
                ]
                for row in block_rows
            ]
        )
        return mosaic[top % block_height :, left % block_width :][:ny, :nx].astype(
            np.float32
        )
