"""Helpers for writing synthetic change files and shapefiles."""

import struct
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import accumulate
from pathlib import Path
from xml.sax.saxutils import quoteattr

Point = tuple[float, float]
#: Polygon rings, a single point, or a null geometry.
Shape = list[list[Point]] | Point | None

POSTCODE_FIELDS = (("plz", "C", 5), ("town", "C", 24), ("residents", "N", 9))


def save_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_files_recursive(directory: Path) -> list[str]:
    return sorted(
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    )


def tags_xml(tags: Mapping[str, str] | Iterable[tuple[str, str]]) -> str:
    pairs = tags.items() if isinstance(tags, Mapping) else tags
    return "".join(
        f"<tag k={quoteattr(key)} v={quoteattr(value)}/>" for key, value in pairs
    )


def node_xml(node_id, tags=(("shop", "bakery"),), **changed) -> str:
    """Build XML for a valid node in the first golden box. ``changed`` overrides attributes; None omits one."""
    defaults = {
        "version": 1,
        "changeset": 1,
        "timestamp": "2024-09-01T10:00:00Z",
        "lon": 13.125,
        "lat": 52.125,
    }
    attributes = {"id": node_id, **defaults, **changed}
    attrs_xml = " ".join(
        f"{name}={quoteattr(str(value))}"
        for name, value in attributes.items()
        if value is not None
    )
    return f"<node {attrs_xml}>{tags_xml(tags)}</node>"


def way_xml(way_id, refs: Iterable, tags, **changed) -> str:
    """Build XML for a valid way referencing the nodes in ``refs``. ``changed`` overrides attributes."""
    start_tag_suffix = (
        node_xml(way_id, {}, lon=None, lat=None, **changed)
        .removeprefix("<node")
        .removesuffix("</node>")
    )
    return f"<way{start_tag_suffix}{''.join(f'<nd ref={quoteattr(str(ref))}/>' for ref in refs)}{tags_xml(tags)}</way>"


def change_xml(*elements: str, action: str = "create") -> str:
    return f"<osmChange><{action}>{''.join(elements)}</{action}></osmChange>"


def rectangle(xmin: float, ymin: float, xmax: float, ymax: float) -> list[Point]:
    """Return the rectangle as a closed, clockwise ring."""
    return [(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]


def shapefile_layer(
    layer: str,
    shapes: Sequence[Shape],
    rows: Sequence[tuple],
    fields: Sequence[tuple[str, str, int]] = POSTCODE_FIELDS,
    deleted: Collection[int] = (),
    encoding: str = "UTF-8",
) -> dict[str, bytes]:
    """Build a layer's component files, keyed by file name. Each field is (name, DBF type code, width)."""
    return {
        f"{layer}.shp": _shp(shapes),
        f"{layer}.dbf": _dbf(fields, rows, deleted, encoding),
        f"{layer}.cpg": encoding.encode(),
    }


def _shp(shapes: Sequence[Shape]) -> bytes:
    records = map(_shape_content, shapes)
    body = b"".join(
        struct.pack(">ii", number, len(record) // 2) + record
        for number, record in enumerate(records, 1)
    )
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def _shape_content(shape: Shape) -> bytes:
    if shape is None:
        return struct.pack("<i", 0)
    if isinstance(shape, tuple):
        return struct.pack("<i2d", 1, *shape)
    points = [point for ring in shape for point in ring]
    xs, ys = zip(*points)
    header = struct.pack(
        "<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(shape), len(points)
    )
    offsets = struct.pack(
        f"<{len(shape)}i", *accumulate(map(len, shape[:-1]), initial=0)
    )
    return header + offsets + b"".join(struct.pack("<2d", *point) for point in points)


def _dbf(fields, rows, deleted, encoding) -> bytes:
    record_size = 1 + sum(width for _, _, width in fields)
    parts = [
        struct.pack("<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), record_size)
    ]
    parts += [
        struct.pack("<11sc4xB15x", name.encode(), type_code.encode(), width)
        for name, type_code, width in fields
    ]
    parts.append(b"\r")
    for row_index, row in enumerate(rows):
        parts.append(b"*" if row_index in deleted else b" ")
        texts = ("" if value is None else str(value) for value in row)
        parts += [
            text.encode(encoding).ljust(width)
            for text, (_, _, width) in zip(texts, fields, strict=True)
        ]
    return b"".join(parts) + b"\x1a"
