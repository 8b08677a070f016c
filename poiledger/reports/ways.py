"""Reports on features mapped as ways, such as buildings, which the node log omits. The source is ``way_files``.

Rejected files are skipped entirely. In accepted files, an edit is dropped if its id, version, changeset or
timestamp cannot be parsed, or if it is a node without valid coordinates. Tags with a missing key or value
and non-numeric node references are also dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.conversions import to_long
from poiledger.functions.dates import DAY_SECONDS
from poiledger.functions.geometry import envelope, cartesian_coordinates
from poiledger.functions.tags import category, complete_tags, preferred_name, tag
from poiledger.operators.areas import overwrite_postcodes
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.history import top_row_per_key, is_delete
from poiledger.operators.polygon_join import covers, upward_edges
from poiledger.operators.running import max_before, with_running_aggregates
from poiledger.operators.validation import accepted, check_files, typed_attributes
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe

WAY_KEY = ["way_id", "way_version"]
# OpenStreetMap stores coordinates to seven decimal places.
COORDINATE_DECIMALS = 7
# Each node's history is processed in time buckets of this length.
TIME_BUCKET_MICROSECONDS = 30 * DAY_SECONDS * 10**6


def way_poi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edits of POIs that are mapped as ways, each with the centroid of its nodes and a postcode.

    A way only references its nodes. Each node resolves to its highest version as of the way's edit time, and
    is ignored if that version is a delete. ``located_nodes`` is how many of the way's ``nodes`` resolve to a
    position. If none do, the way has null coordinates and keeps its tagged postcode.
    """
    archive = MapArchive(spark, data_dir)
    ways, nodes = way_and_node_edits(archive)
    pois = ways.where(archive.is_poi).select(
        *WAY_KEY,
        "datatype",
        "changeset_id",
        "edited_at",
        category().alias("category"),
        preferred_name().alias("name"),
        tag("addr:postcode").alias("plz"),
        F.array_distinct("node_ids").alias("node_ids"),
    )
    pois = checkpoint_dataframe(top_row_per_key(pois, WAY_KEY, pois.columns))
    pois_with_centroids = pois.join(way_centres(pois, nodes), WAY_KEY, "left").select(
        *pois.drop("node_ids").columns,
        F.array_size("node_ids").cast("bigint").alias("nodes"),
        F.zeroifnull("located_nodes").alias("located_nodes"),
        "lon",
        "lat",
    )
    return overwrite_postcodes(pois_with_centroids, archive.areas)


def building_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current POIs in each current building, and flag places mapped as both a node and a building.

    Points on a building's boundary count as inside, and a POI can match several overlapping buildings.
    ``tenants`` is the row count per building. ``same_place`` is true if the building is itself a POI with the
    same category and the same non-empty name as the tenant.
    """
    archive = MapArchive(spark, data_dir)
    ways, nodes = way_and_node_edits(archive)
    poi_attributes = F.struct(
        category().alias("category"), preferred_name().alias("name")
    )
    is_building = ~is_delete() & (tag("building") != "no")
    way_attributes = ways.select(
        *WAY_KEY,
        F.when(is_building, F.col("node_ids")).alias("node_ids"),
        F.when(archive.is_poi, poi_attributes).alias("own"),
    )
    buildings = build_way_polygons(
        top_row_per_key(way_attributes, ["way_id"], ["way_version"]), nodes
    ).withColumns({"ordinal": F.col("way_id"), "plz": F.lit("")})
    latest_nodes = archive.history.latest(
        F.when(archive.is_live_poi, poi_attributes).alias("identity"), "lon", "lat"
    )
    candidates = BoxIndex(buildings, "rings", "own").all_matches(latest_nodes.dropna())
    matches = checkpoint_dataframe(
        candidates.where(covers(upward_edges("box.rings")))
        .selectExpr(
            "box.ordinal AS way_id",
            "node_id",
            "identity.category",
            "(box.own = identity AND identity.name <> '') <=> true AS same_place",
        )
        .distinct()
    )
    tenant_counts = prepare_lookup_table(
        matches.groupBy("way_id").agg(F.count("*").alias("tenants"))
    )
    return matches.join(tenant_counts, "way_id").select(
        "way_id", "node_id", "category", "tenants", "same_place"
    )


def way_and_node_edits(archive: MapArchive) -> tuple[DataFrame, DataFrame]:
    """Return the valid way edits, with ordered ``node_ids``, and the valid node edits. Each file is parsed once."""
    validated_files = check_files(
        archive.change_texts("way_files"), archive.amenities, with_elements=True
    )
    elements = accepted(validated_files).select(F.explode("elements").alias("element"))
    is_way = F.col("element.element_type") == "way"
    typed_elements = elements.select(
        "element.element_type",
        "element.datatype",
        *(
            value.alias(name)
            for name, value in typed_attributes(F.col("element")).items()
        ),
        F.when(is_way, complete_tags("element.tags")).alias("tags"),
        F.array_compact(F.transform("element.nds.ref", to_long)).alias("node_ids"),
    )
    edits = checkpoint_dataframe(
        typed_elements.dropna(
            subset=["node_id", "node_version", "changeset_id", "edited_at"]
        )
    )
    ways = edits.where("element_type = 'way'").withColumnsRenamed(
        {"node_id": "way_id", "node_version": "way_version"}
    )
    nodes = edits.where(
        "element_type = 'node' AND (datatype = 'delete' OR abs(lon) <= 180 AND abs(lat) <= 90)"
    )
    return ways.drop("element_type", "lon", "lat"), nodes.drop(
        "element_type", "tags", "node_ids"
    )


def way_centres(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``located_nodes``, ``lon`` and ``lat`` for way edits whose ``node_ids`` had positions at ``edited_at``.

    The as-of join unions each node's edits and lookups in time order, avoiding a many-to-many join of histories.
    Positions are averaged in 3D Cartesian coordinates to handle ways that cross the antimeridian.
    """
    time_key = 2 * F.unix_micros("edited_at")
    way_nodes = ways.select(
        *WAY_KEY, (time_key + 1).alias("moment"), F.explode("node_ids").alias("node_id")
    )
    node_states = nodes.join(
        prepare_lookup_table(way_nodes.select("node_id").distinct()), "node_id"
    ).select(
        "node_id",
        time_key.alias("moment"),
        F.struct("node_version", "datatype", "lon", "lat").alias("state"),
    )
    timeline = node_states.unionByName(
        way_nodes.drop(*WAY_KEY), allowMissingColumns=True
    )
    timeline = checkpoint_dataframe(
        timeline.groupBy("node_id", "moment").agg(F.max("state").alias("state"))
    )
    as_of_positions = (
        with_running_aggregates(
            timeline,
            ["node_id"],
            "moment",
            {"then": max_before("state")},
            min_span=2 * TIME_BUCKET_MICROSECONDS,
        )
        .where("state IS NULL")
        .select("node_id", "moment", "then.*")
        .where(~is_delete())
        .withColumns(cartesian_coordinates())
    )
    # Sum integer micrometres so that the result does not depend on row order.
    coordinate_sums = (F.expr(f"sum(bigint({axis} * 1e6)) AS {axis}") for axis in "xyz")
    return (
        way_nodes.join(
            prepare_lookup_table(as_of_positions.select("node_id", "moment", *"xyz")),
            ["node_id", "moment"],
        )
        .groupBy(*WAY_KEY)
        .agg(F.count("*").alias("located_nodes"), *coordinate_sums)
        .select(
            *WAY_KEY,
            "located_nodes",
            F.round(F.degrees(F.atan2("y", "x")), COORDINATE_DECIMALS).alias("lon"),
            F.round(
                F.degrees(F.atan2("z", F.hypot("x", "y"))), COORDINATE_DECIMALS
            ).alias("lat"),
        )
    )


def build_way_polygons(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the closed ``ways`` whose nodes all currently exist, replacing ``node_ids`` with ``rings`` and bounds.

    Longitudes are unwrapped so that each edge spans at most 180 degrees. A polygon crossing the antimeridian
    therefore extends beyond 180 degrees and is emitted once for each side.
    """
    closed_ways = checkpoint_dataframe(
        ways.where(
            "size(node_ids) >= 4 AND get(node_ids, 0) = try_element_at(node_ids, -1)"
        )
    )
    positions = (
        top_row_per_key(nodes, ["node_id"], ["node_version"])
        .where(~is_delete())
        .select("node_id", "lon", "lat")
    )
    vertex_window = Window.partitionBy("way_id").orderBy("place")
    antimeridian_crossing = F.zeroifnull(
        F.rint((F.lag("lon").over(vertex_window) - F.col("lon")) / 360).cast("int")
    )
    way_vertices = (
        closed_ways.select("way_id", F.posexplode("node_ids").alias("place", "node_id"))
        .join(prepare_lookup_table(positions), "node_id")
        .withColumn("crossing", antimeridian_crossing)
        .withColumn("lap", F.sum("crossing").over(vertex_window))
        .groupBy("way_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "lap", "lon", "lat"))).alias(
                "corners"
            )
        )
    )
    ring_sql = "transform(corners, corner -> struct(corner.lon + 360 * (corner.lap - side) AS lon, corner.lat AS lat))"
    return (
        closed_ways.join(way_vertices, "way_id")
        .where("size(corners) = size(node_ids)")
        .withColumn(
            "side",
            F.expr(
                "explode(sequence(array_min(corners.lap) - 1, array_max(corners.lap) + 1))"
            ),
        )
        .select(*ways.drop("node_ids").columns, F.expr(f"array({ring_sql}) AS rings"))
        .withColumns(envelope("rings"))
        .where("xmin <= 180 AND xmax >= -180")
    )
