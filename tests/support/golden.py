"""Golden data covering every extraction rule: a synthetic change file, three areas and the expected change log."""

from datetime import UTC, datetime

from poiledger.operators.change_log import LOG_COLUMNS
from tests.support.files import rectangle, shapefile_layer

POSTCODE_BOXES = [
    (0, "10115", 13.0, 52.0, 13.5, 52.5),
    (1, "01067", 13.25, 52.25, 14.0, 53.0),
    (2, "80331", 11.0, 48.0, 12.0, 48.5),
]
SHAPEFILE = shapefile_layer(
    "postcodes",
    [
        [[(13.0, 52.0), (13.0, 52.5), (13.5, 52.0), (13.0, 52.0)]],
        [rectangle(13.25, 52.25, 14.0, 53.0)],
        [rectangle(11.0, 48.0, 11.25, 48.5), rectangle(11.75, 48.0, 12.0, 48.5)],
    ],
    [
        ("10115", "Nordstadt", 20_000),
        ("01067", "Oststadt", 500),
        ("80331", "Südstadt", None),
    ],
)

CHANGE_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osmChange version="0.6" generator="fixture">
  <modify>
    <node id="1" version="2" changeset="100" timestamp="2016-12-12T23:30:00Z" lon="13.125" lat="52.125">
      <tag k="amenity" v="bank"/><tag k="name" v="Stadtbank"/><tag k="name:en" v="City Bank"/>
      <tag k="addr:street" v="Hauptstraße"/><tag k="addr:city" v="Neustadt"/>
      <tag k="addr:postcode" v="99999"/><tag k="addr:country" v="AT"/>
      <tag k="opening_hours" v="24/7"/><tag k="operator" v="A &amp; B"/><tag k="wheelchair" v="yes"/>
    </node>
    <node id="2" version="5" changeset="100" timestamp="2016-12-12T10:00:00Z" lon="13.375" lat="52.375">
      <tag k="amenity" v="cafe"/><tag k="shop" v="bakery"/><tag k="wheelchair" v="limited"/>
    </node>
  </modify>
  <create>
    <node id="3" version="1" changeset="101" timestamp="2016-12-12T11:00:00Z" lon="14.0" lat="53.0">
      <tag k="amenity" v="fuel"/><tag k="shop" v="kiosk"/><tag k="wheelchair" v="Yes"/>
    </node>
    <node id="4" version="1" changeset="101" timestamp="2016-12-12T11:00:00Z" lon="oops" lat="52.125">
      <tag k="amenity" v="bench"/>
    </node>
    <node id="5" version="1" changeset="101" timestamp="2016-12-12T11:00:00Z" lon="13.125" lat="52.125"/>
    <way id="900"><nd ref="5"/><tag k="shop" v="mall"/></way>
    <node id="6" version="1" changeset="101" timestamp="2016-12-12T11:00:00Z" lon="2.25" lat="48.75">
      <tag k="shop" v="no"/><tag k="name" v="Old"/><tag k="name" v="New"/><tag k="operator" v=" padded "/>
      <tag k="addr:postcode" v="75001"/><tag k="addr:country" v="FR"/>
    </node>
  </create>
  <modify>
    <node id="1" version="3" changeset="102" timestamp="2016-12-13T08:00:00Z" lon="13.125" lat="52.125">
      <tag k="amenity" v="bank"/><tag k="name" v="Stadtbank"/><tag k="name:en" v=""/>
    </node>
    <node id="7" version="2" changeset="102" timestamp="2016-12-13T08:00:00Z" lon="13.125" lat="52.125">
      <tag k="amenity" v="arts_centre"/>
    </node>
    <node id="8" version="2" changeset="102" timestamp="2016-12-13T08:00:00Z" lon="13.125" lat="52.125">
      <tag k="amenity" v="Bank"/>
    </node>
    <relation id="901"><member type="node" ref="1" role=""/><tag k="amenity" v="school"/></relation>
  </modify>
  <delete/>
  <delete>
    <node id="9" version="4" changeset="103" timestamp="2016-12-13T09:00:00Z" lon="11.5" lat="48.25">
      <tag k="amenity" v="atm"/>
    </node>
    <node id="10" version="2" changeset="103" timestamp="2016-12-13T09:00:00Z" lon="11.5" lat="48.25"/>
    <node id="4500000011" version="2" changeset="103" timestamp="2016-12-13T09:00:00Z" lon="-70.5" lat="-33.5">
      <tag k="shop" v=""/>
    </node>
  </delete>
  <node id="12" version="1" changeset="104" timestamp="2016-12-13T09:00:00Z" lon="13.125" lat="52.125">
    <tag k="amenity" v="bank"/>
  </node>
</osmChange>
"""


def _build_log_row(
    node_id: int,
    version: int,
    changeset: int,
    day_time: str,
    lon: float,
    lat: float,
    **overrides,
) -> tuple:
    timestamp = datetime.fromisoformat(f"2016-12-{day_time}").replace(tzinfo=UTC)
    values = {
        "nodeId": node_id,
        "version": version,
        "changeSetId": changeset,
        "lon": lon,
        "lat": lat,
    }
    values |= {
        "timestamp": timestamp,
        "dateAsString": f"{timestamp:%Y-%m-%d}",
        "wheelchair": False,
        **overrides,
    }
    return tuple(values.get(name) for name in LOG_COLUMNS)


_BANK_COLUMNS = {
    "datatype": "modify",
    "nodeType": "bank",
    "plz": "10115",
    "country": "DE",
}
_DETAIL_COLUMNS = {
    "streetName": "Hauptstraße",
    "city": "Neustadt",
    "openingHours": "24/7",
    "operator": "A & B",
}
_FOREIGN_COLUMNS = {
    "plz": "75001",
    "country": "FR",
    "name": "New",
    "operator": " padded ",
}

EXPECTED_LOG_ROWS = [
    # A box match overrides the tagged postcode and country. The English name takes precedence, even if empty.
    _build_log_row(
        1,
        2,
        100,
        "12T23:30",
        13.125,
        52.125,
        **_BANK_COLUMNS,
        **_DETAIL_COLUMNS,
        name="City Bank",
        wheelchair=True,
    ),
    _build_log_row(1, 3, 102, "13T08:00", 13.125, 52.125, **_BANK_COLUMNS, name=""),
    # Outside the first area's triangle but inside its bounding box, which has priority over the second box.
    _build_log_row(
        2,
        5,
        100,
        "12T10:00",
        13.375,
        52.375,
        datatype="modify",
        nodeType="cafe",
        plz="10115",
        country="DE",
    ),
    # On a box corner. The shop tag makes it a POI, but its category comes from the unlisted amenity.
    _build_log_row(
        3,
        1,
        101,
        "12T11:00",
        14.0,
        53.0,
        datatype="create",
        nodeType="fuel",
        plz="01067",
        country="DE",
    ),
    # No box matches, so the address tags are kept. The last duplicate name tag is used, and values are not trimmed.
    _build_log_row(
        6,
        1,
        101,
        "12T11:00",
        2.25,
        48.75,
        datatype="create",
        nodeType="no",
        **_FOREIGN_COLUMNS,
    ),
    # In the gap between the two parts of a multipart area.
    _build_log_row(
        9,
        4,
        103,
        "13T09:00",
        11.5,
        48.25,
        datatype="delete",
        nodeType="atm",
        plz="80331",
        country="DE",
    ),
    _build_log_row(
        4_500_000_011, 2, 103, "13T09:00", -70.5, -33.5, datatype="delete", nodeType=""
    ),
]
