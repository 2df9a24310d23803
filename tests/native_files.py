"""Writers for small NetCDF and GeoTIFF test files, based on the format specifications."""

import struct
import zlib

import numpy as np

_NETCDF_TYPES = {"int16": 3, "int32": 4, "float32": 5, "float64": 6}


def _pad_to_four_bytes(content: bytes) -> bytes:
    return content + bytes(-len(content) % 4)


def _encode_big_endian(values: np.ndarray) -> bytes:
    return _pad_to_four_bytes(
        np.asarray(values).astype(values.dtype.newbyteorder(">")).tobytes()
    )


def _words(*numbers: int) -> bytes:
    return struct.pack(f">{len(numbers)}I", *numbers)


def _encode_named_list(tag: int, entries: dict[str, bytes]) -> bytes:
    items = (
        _words(len(name)) + _pad_to_four_bytes(name.encode()) + entry
        for name, entry in entries.items()
    )
    return _words(tag if entries else 0, len(entries)) + b"".join(items)


def _encode_attributes(attrs: dict) -> bytes:
    return _encode_named_list(
        12,
        {
            key: _words(_NETCDF_TYPES[x.dtype.name], 1) + _encode_big_endian(x)
            for key, x in attrs.items()
        },
    )


def build_netcdf(
    variables: dict[str, tuple], version: int = 1, unlimited: str | None = None
) -> bytes:
    """Build a classic NetCDF file from variables given as ``(dimension names, values, attributes)``."""
    dim_sizes = {
        dim: n
        for dims, values, _ in variables.values()
        for dim, n in zip(dims, values.shape)
    }
    record_vars = [
        name for name, (dims, _, _) in variables.items() if dims[0] == unlimited
    ]
    blocks = [
        (name, _encode_big_endian(values))
        for name, (_, values, _) in variables.items()
        if name not in record_vars
    ]
    for record_index in range(dim_sizes.get(unlimited, 0)):
        blocks += [
            (name, _encode_big_endian(variables[name][1][record_index]))
            for name in record_vars
        ]

    def build_header(offset: int) -> bytes:
        entries = {}
        for name, content in blocks[: len(variables)]:
            dims, values, attrs = variables[name]
            entries[name] = _words(
                len(dims), *map([*dim_sizes].index, dims)
            ) + _encode_attributes(attrs)
            entries[name] += _words(
                _NETCDF_TYPES[values.dtype.name], len(content)
            ) + offset.to_bytes(4 * version)
            offset += len(content)
        dim_entries = {
            dim: _words(0 if dim == unlimited else size)
            for dim, size in dim_sizes.items()
        }
        preamble = b"CDF" + bytes([version]) + _words(dim_sizes.get(unlimited, 0))
        return (
            preamble
            + _encode_named_list(10, dim_entries)
            + _encode_attributes({"edition": np.int16(3)})
            + _encode_named_list(11, entries)
        )

    return build_header(len(build_header(0))) + b"".join(
        content for _, content in blocks
    )


def _encode_block(block: np.ndarray, byte_order: str, predictor: int) -> bytes:
    if predictor == 3:
        byte_planes = (
            block.astype(block.dtype.newbyteorder(">"))
            .view(np.uint8)
            .reshape(*block.shape, -1)
        )
        block = byte_planes.transpose(0, 2, 1).reshape(len(block), -1)
    if predictor > 1:
        block = np.diff(block, axis=1, prepend=block.dtype.type(0))
    return block.astype(block.dtype.newbyteorder(byte_order)).tobytes()


def build_geotiff(
    elevations,
    north,
    west,
    pixel_size,
    byte_order="<",
    tile=None,
    predictor=1,
    is_point=True,
    void="-9999",
) -> bytes:
    """Build a GeoTIFF with five-row strips or square tiles, using Deflate compression if ``predictor > 1``."""
    height, width = elevations.shape
    if tile:
        padded = np.pad(elevations, [(0, -height % tile), (0, -width % tile)])
        blocks = [
            padded[y : y + tile, x : x + tile]
            for y in range(0, height, tile)
            for x in range(0, width, tile)
        ]
    else:
        blocks = [elevations[y : y + 5] for y in range(0, height, 5)]
    blocks = [_encode_block(block, byte_order, predictor) for block in blocks]
    blocks = [zlib.compress(block) for block in blocks] if predictor > 1 else blocks
    sizes = [len(block) for block in blocks]
    offsets = np.cumsum([8, *sizes[:-1]]).tolist()
    layout_tags = (
        {322: [tile], 323: [tile], 324: offsets, 325: sizes}
        if tile
        else {273: offsets, 278: [5], 279: sizes}
    )
    short_tags = {
        256: [width],
        257: [height],
        258: [8 * elevations.itemsize],
        259: [8 if predictor > 1 else 1],
    }
    short_tags |= {317: [predictor], 339: ["uif".index(elevations.dtype.kind) + 1]}
    short_tags |= {34735: [1, 1, 0, 2, 1024, 0, 1, 2, 1025, 0, 1, 1 + is_point]}
    double_tags = {33550: [pixel_size, pixel_size, 0], 33922: [0, 0, 0, west, north, 0]}
    tag_groups = [
        (3, "H", short_tags),
        (4, "I", layout_tags),
        (12, "d", double_tags),
        (2, "B", {42113: [*void.encode(), 0]}),
    ]
    body = _pad_to_four_bytes(b"".join(blocks))
    entries = {}
    for field_type, format_char, tags in tag_groups:
        for tag, values in tags.items():
            content = _pad_to_four_bytes(
                struct.pack(f"{byte_order}{len(values)}{format_char}", *values)
            )
            if len(content) > 4:
                content, body = (
                    struct.pack(f"{byte_order}I", 8 + len(body)),
                    body + content,
                )
            entries[tag] = (
                struct.pack(f"{byte_order}HHI", tag, field_type, len(values)) + content
            )
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HI", 42, 8 + len(body)
    )
    directory = (
        struct.pack(f"{byte_order}H", len(entries))
        + b"".join(map(entries.get, sorted(entries)))
        + bytes(4)
    )
    return header + body + directory


def save(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
