"""Row-by-row reference implementation of the jobs in plain Python, sharing no logic with the library."""

import math
import re
import struct
from collections.abc import Collection, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import NamedTuple
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

from tests.support.archives import read_rows

ATTRIBUTES = ("id", "version", "changeset", "timestamp", "lon", "lat")
FAULTS = ("missing_attribute", "bad_value")


class Element(NamedTuple):
    action: str
    kind: str
    attributes: dict[str, str]
    entries: list[tuple[str | None, str | None]]
    refs: list[str | None]

    @property
    def tags(self) -> dict[str, str]:
        return {key: value for key, value in self.entries if None not in (key, value)}


class Record(NamedTuple):
    ordinal: int
    fields: dict[str, str | None]
    rings: list[list[tuple[float, float]]] | None


def load_amenities(data_dir: str) -> set[str]:
    return {row["amenity"] for row in read_rows(data_dir, "poi_amenities")}


def load_change_texts(data_dir: str) -> dict[str, str]:
    return {
        row["file_path"]: row["xml_text"] for row in read_rows(data_dir, "change_files")
    }


def load_shape_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_name"]: row["file_bytes"]
        for row in read_rows(data_dir, "shape_files")
    }


def load_nodes(data_dir: str, table: str = "base_nodes") -> list[dict]:
    """Load nodes deduplicated by ID and version, with ``tags`` converted to a dictionary."""
    versions = {
        (row["node_id"], row["node_version"]): row for row in read_rows(data_dir, table)
    }
    return [
        {**row, "tags": {tag["k"]: tag["v"] for tag in row["tags"] or []}}
        for row in versions.values()
    ]


def load_pois(data_dir: str, table: str = "base_nodes") -> list[dict]:
    amenities = load_amenities(data_dir)
    return [
        node for node in load_nodes(data_dir, table) if is_poi(node["tags"], amenities)
    ]


def is_poi(tags: Mapping[str, str], amenities: Collection[str]) -> bool:
    return "shop" in tags or tags.get("amenity") in amenities


def category(tags: Mapping[str, str]) -> str | None:
    return tags.get("amenity", tags.get("shop"))


def name(tags: Mapping[str, str]) -> str | None:
    return tags.get("name:en", tags.get("name"))


def haversine_metres(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (lon_a, lat_a, lon_b, lat_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def bounds(rings: list | None) -> tuple:
    if not rings:
        return (None,) * 4
    xs, ys = zip(*(point for ring in rings for point in ring))
    return min(xs), min(ys), max(xs), max(ys)


def sorted_valid_boxes(boxes: Iterable[tuple]) -> list[tuple]:
    """Return the valid boxes in priority order. Each box is (ordinal, postcode, xmin, ymin, xmax, ymax)."""
    return sorted(
        box
        for box in boxes
        if None not in box and box[2] <= box[4] and box[3] <= box[5]
    )


def first_box(boxes: list[tuple], lon: float | None, lat: float | None) -> tuple:
    """Return the ordinal and postcode of the first box from ``sorted_valid_boxes`` that contains the point."""
    if None not in (lon, lat):
        for ordinal, plz, xmin, ymin, xmax, ymax in boxes:
            if xmin <= lon <= xmax and ymin <= lat <= ymax:
                return ordinal, plz
    return None, None


def address(
    boxes: list[tuple], lon: float | None, lat: float | None, tags: Mapping[str, str]
) -> tuple:
    """Return the postcode and country for the first matching box, falling back to the address tags."""
    _, plz = first_box(boxes, lon, lat)
    return (plz, "DE") if plz else (tags.get("addr:postcode"), tags.get("addr:country"))


def area_boxes(data_dir: str) -> list[tuple]:
    return sorted_valid_boxes(
        (
            row["ordinal"],
            row["plz"],
            *bounds(
                [[(pt["lon"], pt["lat"]) for pt in ring] for ring in row["rings"] or []]
            ),
        )
        for row in read_rows(data_dir, "postcode_areas")
    )


def shapefile_boxes(data_dir: str) -> list[tuple]:
    records = read_layer(load_shape_files(data_dir), "postcodes")
    return sorted_valid_boxes(
        (record.ordinal, record.fields["plz"], *bounds(record.rings))
        for record in records
    )


def read_layer(files: Mapping[str, bytes], layer: str) -> Iterator[Record]:
    """Yield the records of a shapefile layer, skipping those flagged as deleted."""
    shp = files[f"{layer}.shp"]
    dbf = files[f"{layer}.dbf"]
    encoding = files[f"{layer}.cpg"].decode().strip()
    num_records, dbf_offset = struct.unpack_from("<IH", dbf, 4)
    widths = {
        dbf[pos : pos + 11].rstrip(b"\0").decode(): dbf[pos + 16]
        for pos in range(32, dbf_offset - 1, 32)
    }
    shp_offset = 100
    for ordinal in range(num_records):
        is_deleted = dbf[dbf_offset] == ord("*")
        fields = {}
        dbf_offset += 1
        for field, width in widths.items():
            fields[field] = (
                dbf[dbf_offset : dbf_offset + width].decode(encoding).strip(" ") or None
            )
            dbf_offset += width
        length = 2 * struct.unpack_from(">i", shp, shp_offset + 4)[0]
        if not is_deleted:
            yield Record(
                ordinal, fields, _rings(shp[shp_offset + 8 : shp_offset + 8 + length])
            )
        shp_offset += 8 + length


def parse_elements(text: str) -> list[Element] | None:
    """Return the elements of all action blocks in document order, or None if the XML is malformed."""
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None
    return [
        Element(
            _local_name(block),
            _local_name(child),
            child.attrib,
            [
                (tag.get("k"), tag.get("v"))
                for tag in child
                if _local_name(tag) == "tag"
            ],
            [
                member.get("ref")
                for member in child
                if _local_name(member) in ("nd", "member")
            ],
        )
        for block in root
        for child in block
        if _local_name(block) in ("create", "modify", "delete")
        and _local_name(child) in ("node", "way", "relation")
    ]


def parse_nodes(text: str) -> list[Element]:
    return [element for element in parse_elements(text) or [] if element.kind == "node"]


def to_long(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_attributes(node: Element) -> tuple:
    """Parse the node's ``ATTRIBUTES``, returning None for each missing or unparseable value."""
    node_id, version, changeset, timestamp, lon, lat = (
        node.attributes.get(attr, "") for attr in ATTRIBUTES
    )
    return (
        *map(to_long, (node_id, version, changeset)),
        _to_instant(timestamp),
        _to_double(lon),
        _to_double(lat),
    )


def classify_node(node: Element, amenities: Collection[str]) -> str:
    """Classify the node as ``kept``, ``skipped`` or one of ``FAULTS``."""
    if set(ATTRIBUTES) - node.attributes.keys() or any(
        None in entry for entry in node.entries
    ):
        return "missing_attribute"
    if not is_poi(node.tags, amenities):
        return "skipped"
    return "bad_value" if None in parse_attributes(node) else "kept"


def verdict(text: str, amenities: Collection[str]) -> str:
    if parse_elements(text) is None:
        return "malformed"
    statuses = {classify_node(node, amenities) for node in parse_nodes(text)}
    return next((error for error in FAULTS if error in statuses), "ok")


def accepted_nodes(texts: Iterable[str], amenities: Collection[str]) -> list[Element]:
    return [
        node
        for text in texts
        if verdict(text, amenities) == "ok"
        for node in parse_nodes(text)
    ]


def log_row(node: Element, boxes: list[tuple], tz: str = "UTC") -> tuple:
    node_id, version, changeset, timestamp, lon, lat = parse_attributes(node)
    tags = node.tags
    plz, country = address(boxes, lon, lat, tags)
    return (
        *(
            tags.get("addr:street"),
            tags.get("addr:city"),
            country,
            tags.get("opening_hours"),
            name(tags),
        ),
        *(
            tags.get("operator"),
            node.action,
            category(tags),
            plz,
            str(timestamp.astimezone(ZoneInfo(tz)).date()),
        ),
        *(
            node_id,
            changeset,
            version,
            lon,
            lat,
            timestamp,
            tags.get("wheelchair") == "yes",
        ),
    )


def log(
    texts: Iterable[str],
    amenities: Collection[str],
    boxes: list[tuple],
    tz: str = "UTC",
) -> list[tuple]:
    return [
        log_row(node, boxes, tz)
        for node in accepted_nodes(texts, amenities)
        if is_poi(node.tags, amenities)
    ]


def current_pois(
    texts: Iterable[str], amenities: Collection[str], boxes: list[tuple]
) -> list[tuple]:
    versions = [
        (parse_attributes(node), node)
        for node in accepted_nodes(texts, amenities)
        if None not in parse_attributes(node)[:2]
    ]
    latest = {
        attrs[0]: (attrs, node)
        for attrs, node in sorted(versions, key=lambda pair: pair[0][:2])
    }
    return [
        (
            node_id,
            version,
            category(node.tags),
            name(node.tags),
            address(boxes, lon, lat, node.tags)[0],
            lon,
            lat,
        )
        for (node_id, version, _, _, lon, lat), node in latest.values()
        if node.action != "delete" and is_poi(node.tags, amenities)
    ]


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _to_double(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def _to_instant(text: str) -> datetime | None:
    try:
        is_iso_utc = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", text)
        return datetime.fromisoformat(text).astimezone(UTC) if is_iso_utc else None
    except ValueError:
        return None


def _rings(content: bytes) -> list | None:
    if content[0] == 0:
        return None
    if content[0] == 1:
        return [[struct.unpack_from("<2d", content, 4)]]
    num_parts, num_points = struct.unpack_from("<2i", content, 36)
    offsets = [*struct.unpack_from(f"<{num_parts}i", content, 44), num_points]
    points = list(struct.iter_unpack("<2d", content[44 + 4 * num_parts :]))
    return [points[offsets[part] : offsets[part + 1]] for part in range(num_parts)]
