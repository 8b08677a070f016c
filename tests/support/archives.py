"""Builders for small synthetic test archives: one with edge-case rows and one with no rows."""

import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import (
    change_xml,
    node_xml,
    rectangle,
    shapefile_layer,
    tags_xml,
    way_xml,
)

START = datetime(2024, 9, 1, tzinfo=UTC)
HOT_NODE, HOT_CHANGESET = 7, 1

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_VERSION = {
    "node_id": _LONG,
    "node_version": _LONG,
    "changeset_id": _LONG,
    "edited_at": _INSTANT,
}
_STATE = {
    "lon": _DOUBLE,
    "lat": _DOUBLE,
    "tags": pa.list_(pa.struct({"k": _TEXT, "v": _TEXT})),
}
_RINGS = pa.list_(pa.list_(pa.struct({"lon": _DOUBLE, "lat": _DOUBLE})))
_BOUNDS = dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), _DOUBLE)
_COLUMNS = {
    "change_files": {
        "file_path": _TEXT,
        "inbox": _TEXT,
        "arrived_at": _INSTANT,
        "xml_text": _TEXT,
    },
    "way_files": {
        "file_path": _TEXT,
        "inbox": _TEXT,
        "arrived_at": _INSTANT,
        "xml_text": _TEXT,
    },
    "node_changes": {**_VERSION, "datatype": _TEXT, "published_at": _INSTANT, **_STATE},
    "base_nodes": {**_VERSION, **_STATE},
    "postcode_areas": {
        "ordinal": _LONG,
        "plz": _TEXT,
        "town": _TEXT,
        "residents": _LONG,
        "rings": _RINGS,
    },
    "postcode_boxes": {"ordinal": _LONG, "plz": _TEXT, **_BOUNDS},
    "shape_files": {"file_name": _TEXT, "file_bytes": pa.binary()},
    "poi_amenities": {"amenity": _TEXT},
    "calendar_areas": {
        "ordinal": _LONG,
        "time_zone": _TEXT,
        "calendar_id": _LONG,
        **_BOUNDS,
    },
    "calendar_holidays": {"calendar_id": _LONG, "kind": _TEXT, "holiday": pa.date32()},
}

_AREAS = [
    (
        3,
        "01067",
        "Altdorf",
        900,
        [rectangle(10.0, 50.0, 11.0, 51.0), rectangle(10.25, 50.25, 10.5, 50.5)[::-1]],
    ),
    (
        1,
        "30159",
        "Eckdorf",
        0,
        [[(11.0, 50.0), (11.0, 51.0), (12.0, 50.0), (11.0, 50.0)]],
    ),
    (
        8,
        "30161",
        None,
        None,
        [[(11.0, 51.0), (12.0, 51.0), (12.0, 50.0), (11.0, 51.0)]],
    ),
    (4, "01069", "Inseldorf", 40, [rectangle(10.25, 50.25, 10.5, 50.5)]),
    (5, "01070", "Doppeldorf", 1, [rectangle(10.25, 50.25, 10.5, 50.5)]),
    (
        6,
        "30159",
        "Eckdorf",
        0,
        [[(11.0, 50.0), (11.0, 51.0), (12.0, 50.0), (11.0, 50.0)]],
    ),
    (
        9,
        "01067",
        "Altdorf",
        None,
        [rectangle(10.0, 51.0, 11.0, 52.0), rectangle(11.75, 51.75, 12.0, 52.0)],
    ),
    (0, "99999", "Nirgends", 5, None),
    (2, "03000", "Leerdorf", 5, []),
]
_VALUES = {
    "amenity": ["bank", "bank", "atm", "cafe", "pharmacy", "bench", "Bank", "café", ""],
    "shop": ["supermarket", "supermarket", "bakery", "no", ""],
    "name": [
        "Bäckerei am Markt",
        " BÄCKEREI AM MARKT ",
        "Bäckerei am Markte",
        "🥨🥨",
        "",
        "  ",
        "x" * 3_000,
    ],
    "name:en": ["Market Bakery", ""],
    "operator": ["Talbank AG", " talbank ag", "Bergbank", " ", "\t"],
    "opening_hours": [
        "24/7",
        "Fr-Mo 22:00-02:00; Su off",
        "Mo-Su 10:00-10:00;We 08:00-24:00",
        "Mo 9-5",
        "24/7\n",
        "",
    ],
    "wheelchair": ["yes", "no", "limited", "Yes", " "],
    "addr:postcode": ["01067", " 01067", "30159", "D-30159", ""],
    "addr:country": ["DE", "de", "AT"],
    "addr:street": ["Am <Markt> & Co", " "],
    "addr:city": ["Altdorf"],
    "Shop": ["kiosk"],
}
# Polygon vertices and boundaries, both sides of the antimeridian, a pole, and signed zeros.
_EDGE_CASES = [
    (11.0, 50.0),
    (11.0, 50.75),
    (11.5, 50.5),
    (10.25, 50.375),
    (12.0, 52.0),
    (180.0, -16.5),
    (-179.9998, -16.5),
    (25.0, 90.0),
    (-155.0, 89.9997),
    (0.0, 0.0),
    (-0.0, 0.0),
]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_archive(output_dir: Path, **tables: list[tuple | dict]) -> str:
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in _COLUMNS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_archive(output_dir: Path) -> str:
    return write_archive(
        output_dir, shape_files=list(shapefile_layer("postcodes", [], []).items())
    )


def write_edge_case_archive(output_dir: Path) -> str:
    """Write an archive of low-cardinality data so that ties, reverts, duplicates, gaps and hot keys are common."""
    rng = random.Random(1)
    base_nodes = [
        make_edit(
            node_id,
            rng.randint(1, 3),
            at=-86_400 * rng.randint(0, 3),
            **_random_state(rng),
        )
        for node_id in range(-5, 395)
    ]
    return write_archive(
        output_dir,
        base_nodes=base_nodes,
        node_changes=_node_changes(rng),
        change_files=_change_files(rng),
        postcode_areas=_AREAS,
        postcode_boxes=_boxes(rng),
        shape_files=list(_shape_files().items()),
        poi_amenities=[
            ("bank",),
            ("atm",),
            ("cafe",),
            ("cafe",),
            ("pharmacy",),
            ("arts_center",),
        ],
        way_files=_way_files(rng),
    )


def make_edit(
    node_id: int,
    version: int,
    datatype: str = "modify",
    at: int = 0,
    delay: int = 60,
    **overrides,
) -> dict:
    """Build a ``node_changes`` row for a bakery, edited ``at`` seconds after ``START`` and published ``delay`` seconds later."""
    return {
        "node_id": node_id,
        "node_version": version,
        "datatype": datatype,
        "changeset_id": HOT_CHANGESET,
        "edited_at": START + timedelta(seconds=at),
        "published_at": START + timedelta(seconds=at + delay),
        "lon": 13.125,
        "lat": 52.125,
        "tags": [("shop", "bakery")],
        **overrides,
    }


def _random_position(rng: random.Random) -> tuple[float, float]:
    draw = rng.random()
    if draw < 0.2:
        return rng.choice(_EDGE_CASES)
    if draw < 0.35:
        return 10.75, 50.75
    spread = 0.004 if draw < 0.7 else 1.4
    return round(10.75 + rng.uniform(-spread, spread), 7), round(
        50.75 + rng.uniform(-spread, spread), 7
    )


def _random_state(rng: random.Random) -> dict:
    keys = [key for key in ("amenity", "shop", "name") if rng.random() < 0.6]
    keys += rng.choices(list(_VALUES), k=rng.choice([0, 3, 9]))
    tags = [(key, rng.choice(_VALUES[key])) for key in keys]
    lon, lat = _random_position(rng)
    return {"lon": lon, "lat": lat, "tags": tags or rng.choice([None, []])}


def _node_changes(rng: random.Random) -> list[dict]:
    rows = []
    for node_id in [HOT_NODE, *range(300, 460)]:
        states = [_random_state(rng), _random_state(rng)]
        states.append({**states[0], "tags": (states[0]["tags"] or [])[::-1]})
        states.append(
            {
                **states[1],
                **rng.choice(
                    [{"lon": None}, {"lon": None, "lat": None}, {"lon": 10.6}]
                ),
            }
        )
        offset_seconds = (
            rng.randrange(0, 85 * 86_400, 1_800) if node_id != HOT_NODE else 0
        )
        for version in range(1, 300 if node_id == HOT_NODE else rng.randint(2, 8)):
            offset_seconds += rng.choice(
                [0, -600, 3_600, 3_601, 86_400 if node_id == HOT_NODE else 604_800]
            )
            datatype = (
                "create"
                if version == 1
                else rng.choice(["modify"] * 6 + ["delete", "delete", "create"])
            )
            delay = rng.choice([30, 60, -5, 86_400, 86_401, 40 * 86_400])
            changeset_id = rng.choice(
                [HOT_CHANGESET, rng.randint(2, 30), rng.randint(2, 30)]
            )
            row = make_edit(
                node_id,
                version,
                datatype,
                offset_seconds,
                delay,
                changeset_id=changeset_id,
                **rng.choice(states),
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    rows += [make_edit(1_000, 1, "create", lon=10.75, lat=50.75)] * 300
    rng.shuffle(rows)
    return rows


def _boxes(rng: random.Random) -> list[tuple]:
    bounds = [(10.76, 50.75, 10.77, 50.76)] * 80
    bounds += [
        (0.0, 0.0, 0.0, 0.0),
        (11.5, 49.0, 14.0, 53.0),
        (179.9, -17.0, 180.0, -16.0),
    ]
    bounds += [
        (11.0, 51.0, 10.0, 50.0),
        (None, 50.0, 11.0, 51.0),
        (None, None, None, None),
    ]
    for _ in range(160):
        (lon, lat), size = _random_position(rng), rng.choice([0.0, 0.0005, 0.002])
        bounds.append((lon - size, lat - size, lon, lat))
    ordinals = rng.sample(range(5_000), len(bounds))
    return [
        (ordinal, f"B {ordinal % 40}", *box) for ordinal, box in zip(ordinals, bounds)
    ]


def _change_files(rng: random.Random) -> list[tuple]:
    blocks = []
    for node_id in range(2_000, 2_040):
        for version in range(1, rng.randint(2, 5)):
            state = _random_state(rng)
            timestamp = f"{START + timedelta(hours=rng.randint(0, 2_000)):%Y-%m-%dT%H}:30:00.1234567Z"
            node = node_xml(
                node_id,
                state.pop("tags") or [],
                version=version,
                timestamp=timestamp,
                **state,
            )
            blocks.append((rng.choice(["create", "modify", "modify", "delete"]), node))
    for way_id in range(12):
        refs = "".join(
            f'<nd ref="{ref}"/>'
            for ref in rng.choices([1, 2, 7, 310, 2_001, 9_999, "x"], k=way_id % 5)
        )
        tags = tags_xml(
            {"shop" if way_id % 4 else "building": "yes", "addr:postcode": "12345"}
        )
        blocks.append(
            (
                "modify",
                f'<way id="{way_id}" version="2">{refs}{tags}<tag k="amenity"/></way>',
            )
        )
    blocks.append(
        (
            "delete",
            '<relation id="1"><member ref="1"/><tag k="amenity" v="cafe"/></relation>',
        )
    )

    def sample_blocks() -> str:
        return "\r\n".join(
            f"<{action}>{element}</{action}>"
            for action, element in rng.choices(blocks, k=9)
        )

    valid_xml = [f"<osmChange>{sample_blocks()}</osmChange>" for _ in range(24)]
    xml_by_path = {
        f"minute/s{index % 2}/{index * 3 // 4:09d}.osc": text
        for index, text in enumerate(valid_xml)
    }
    xml_by_path |= {
        f"mirror/a+b 100%/{index * index:09d}.osc": valid_xml[0] for index in range(10)
    }
    xml_by_path["mirror/s0/000000001.osc"] = change_xml(
        node_xml("none", {"amenity": "bench"}, lon="east")
    )
    # The remaining files are intentionally malformed.
    xml_by_path["upload/s0/000000001.osc"] = ""
    xml_by_path["upload/s0/000000002.osc.tmp"] = valid_xml[1][:-30]
    xml_by_path["upload/s0/000000003.osc"] = change_xml(
        node_xml(1), node_xml(2, {}, lat=None)
    )
    xml_by_path["upload/s0/000000007.osc"] = change_xml(
        node_xml(3), node_xml(4, {"amenity": "cafe"}, version="1.0")
    )
    xml_by_path["upload/s0/000000008.OSC"] = valid_xml[2]
    return [
        (path, path.partition("/")[0], START + timedelta(days=rng.randint(0, 90)), text)
        for path, text in xml_by_path.items()
    ]


def _way_files(rng: random.Random) -> list[tuple]:
    """Generate way files that reference a few moved and deleted nodes, with timestamps out of version order."""

    def generate_versions() -> Iterator[tuple[str, dict]]:
        for version in range(1, rng.randint(2, 4)):
            timestamp = f"2024-09-0{rng.randint(1, 5)}T10:00:00Z"
            yield rng.choice(["create", *["modify"] * 8, "delete"]), {
                "version": version,
                "timestamp": timestamp,
            }

    blocks = []
    for node_id in range(30):
        for action, attributes in generate_versions():
            lon, lat = (
                round(center + rng.uniform(-0.004, 0.004), 7)
                for center in (10.75, 50.75)
            )
            blocks.append(
                f"<{action}>{node_xml(node_id, {}, lon=lon, lat=lat, **attributes)}</{action}>"
            )
    for way_id in range(40):
        for action, attributes in generate_versions():
            refs = rng.sample([*range(31), "x"], rng.randint(2, 5))
            tags = [
                ("building", rng.choice(["yes", "yes", "", "no"])),
                *(_random_state(rng)["tags"] or []),
            ]
            way = way_xml(
                way_id, refs + refs[: rng.choice([0, 1, 1, 1])], tags, **attributes
            )
            blocks.append(f"<{action}>{way}</{action}>")
    rng.shuffle(blocks)
    xml_texts = [
        f"<osmChange>{''.join(blocks[start::5])}</osmChange>"
        for start in (0, 1, 2, 3, 4, 4)
    ]
    # The last two files are intentionally malformed.
    xml_texts += [
        xml_texts[0][:-9],
        change_xml(
            node_xml(1, {}, version=9), node_xml(2, {}, lat=None), action="delete"
        ),
    ]
    return [
        (f"outline/s/{index}.osc", "outline", START, text)
        for index, text in enumerate(xml_texts)
    ]


def _shape_files() -> dict[str, bytes]:
    west = [rectangle(10.0, 50.0, 10.75, 51.5)]
    east = [rectangle(11.0, 50.0, 12.0, 51.0)]
    postcode_records = [
        ("11111", "Fort", 1),
        ("01067", "Müßiggang", 950),
        ("02222", None, None),
        ("30159", "Eckdorf", 0),
    ]
    return {
        **shapefile_layer(
            "postcodes", [east, west, None, east], postcode_records, deleted={0}
        ),
        **shapefile_layer(
            "old.v1",
            [west + east],
            [("Köln", 1067)],
            [("town", "C", 9), ("plz", "N", 5)],
            (),
            "cp1252",
        ),
        **shapefile_layer(
            "depots", [(10.0, 50.0), None], [("01067",), (None,)], [("plz", "C", 8)]
        ),
        **shapefile_layer("rivers", [west], [("01067",)], [("PLZ", "C", 5)]),
    }
