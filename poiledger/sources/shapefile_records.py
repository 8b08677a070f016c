"""Record decoders for ``.shp`` and ``.dbf`` files, run inside Spark tasks.

The binary layouts follow the ESRI Shapefile Technical Description and dBASE III.
"""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHP_MAGIC = 9994
SHP_HEADER_BYTES = 100
# Shape types; each has a Z variant with elevations (+10) and an M variant with measures (+20).
NULL_SHAPE = 0
POINT_TYPES = (1, 11, 21)
PART_TYPES = (3, 5, 13, 15, 23, 25)
MULTIPOINT_TYPES = (8, 18, 28)

DBF_BLOCK_BYTES = 32
DBF_END_OF_FIELDS = 0x0D
DBF_DELETED = ord("*")
DBF_DEFAULT_ENCODING = "iso-8859-1"
TEXT_FIELD = "C"

RECORDS_PER_BATCH = 10_000
# Exceptions that the decoders below raise on a corrupt file.
DECODING_ERRORS = (struct.error, ValueError, LookupError)


def shape_batches(data: bytes) -> Iterator[dict[str, pa.Array]]:
    """Yield batches of ``ordinal`` and ``rings`` from a ``.shp`` file. A null shape has null rings."""
    magic, length_words = struct.unpack_from(">i20xi", data)
    if magic != SHP_MAGIC or not SHP_HEADER_BYTES <= 2 * length_words <= len(data):
        raise ValueError("it is cut off or no shapefile")
    content = memoryview(data)[: 2 * length_words]
    offset, batch_start = SHP_HEADER_BYTES, 0
    while offset < len(content):
        shapes = []
        while offset < len(content) and len(shapes) < RECORDS_PER_BATCH:
            start = offset + 8
            offset = start + 2 * struct.unpack_from(">I", content, offset + 4)[0]
            shapes.append(_rings(content[start:offset]))
        yield {
            "ordinal": _ordinals(batch_start, len(shapes)),
            "rings": _ring_array(shapes),
        }
        batch_start += len(shapes)


def field_types(header: bytes) -> dict[str, str]:
    """Return the type code of each field in a ``.dbf`` file."""
    return {name: type_code for name, type_code, _ in _field_layout(header)}


def attribute_batches(
    data: bytes, code_page: str | None
) -> Iterator[dict[str, pa.Array]]:
    """Yield batches of ``ordinal``, ``deleted`` and ``fields`` from a ``.dbf`` file. Blank values become null."""
    count, header_bytes, record_bytes = struct.unpack_from("<IHH", data, 4)
    if header_bytes + count * record_bytes > len(data):
        raise ValueError("it is cut off or no dBASE table")
    layout = _field_layout(data)
    encoding = _encoding(code_page)
    record_offsets = range(
        header_bytes, header_bytes + count * record_bytes, record_bytes
    )
    for batch_start in range(0, count, RECORDS_PER_BATCH):
        records = [
            data[start : start + record_bytes]
            for start in record_offsets[batch_start : batch_start + RECORDS_PER_BATCH]
        ]
        fields = [
            [
                (
                    name,
                    record[field_slice].strip(b" \0").decode(encoding, "replace")
                    or None,
                )
                for name, _, field_slice in layout
            ]
            for record in records
        ]
        yield {
            "ordinal": _ordinals(batch_start, len(records)),
            "deleted": pa.array([record[0] == DBF_DELETED for record in records]),
            "fields": pa.array(fields, pa.map_(pa.string(), pa.string())),
        }


def _field_layout(data: bytes) -> list[tuple[str, str, slice]]:
    """Return each ``.dbf`` field's name, type code and byte range within a record."""
    fields, offset, start = [], DBF_BLOCK_BYTES, 1
    while data[offset] != DBF_END_OF_FIELDS:
        name, type_code, width = struct.unpack_from("<11sc4xB", data, offset)
        fields.append(
            (
                name.split(b"\0")[0].decode("latin-1").strip(),
                type_code.decode(),
                slice(start, start + width),
            )
        )
        offset = offset + DBF_BLOCK_BYTES
        start = start + width
    return fields


def _rings(record: memoryview) -> list[np.ndarray] | None:
    """Decode the record's parts into arrays of (x, y) rows. A point is a single part with one vertex."""
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == NULL_SHAPE:
        return None
    if shape_type in POINT_TYPES:
        return [_vertices(record, 4, 1)]
    if shape_type in MULTIPOINT_TYPES:
        return [_vertices(record, 40, *struct.unpack_from("<I", record, 36))]
    if shape_type not in PART_TYPES:
        raise ValueError(f"shape type {shape_type} is not supported")
    num_parts, num_points = struct.unpack_from("<II", record, 36)
    part_starts = struct.unpack_from(f"<{num_parts}I", record, 44)
    vertices = _vertices(record, 44 + 4 * num_parts, num_points)
    return [
        vertices[start:end]
        for start, end in zip(part_starts, (*part_starts[1:], num_points))
    ]


def _vertices(record: memoryview, offset: int, count: int) -> np.ndarray:
    return np.frombuffer(record, "<f8", 2 * count, offset).reshape(count, 2)


def _ring_array(shapes: list[list[np.ndarray] | None]) -> pa.Array:
    rings = [ring for shape in shapes for ring in shape or ()]
    lon, lat = np.concatenate([np.empty((0, 2)), *rings]).T
    vertices = pa.StructArray.from_arrays(
        [pa.array(lon), pa.array(lat)], ["lon", "lat"]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(len(shape or ()) for shape in shapes)], dtype=np.int32),
        pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rings)], dtype=np.int32), vertices
        ),
        mask=pa.array([shape is None for shape in shapes]),
    )


def _ordinals(first: int, count: int) -> pa.Array:
    return pa.array(np.arange(first, first + count, dtype=np.int64))


def _encoding(code_page: str | None) -> str:
    """Resolve a ``.cpg`` code page, such as ``UTF-8``, ``ANSI 1252`` or ``88591``, to a Python codec name."""
    name = (code_page or "").strip("\ufeff \t\r\n").removeprefix(
        "ANSI "
    ) or DBF_DEFAULT_ENCODING
    if name.isdigit():
        name = f"iso-8859-{name[4:]}" if name.startswith("8859") else f"cp{name}"
    return codecs.lookup(name).name
