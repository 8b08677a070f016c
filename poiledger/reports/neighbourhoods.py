"""Proximity reports. Distances are great-circle metres, including across the antimeridian and the poles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import category, has_amenity, is_cash_point, is_shop, tag
from poiledger.functions.text import normalize_text
from poiledger.operators.clustering import density_clusters
from poiledger.operators.coverage import greedy_cover
from poiledger.operators.nearest import nearest_nodes
from poiledger.operators.proximity import (
    build_probes,
    build_radius_tree,
    aggregate_sites,
    search_within_radius,
    distinct_matches,
)
from poiledger.sources.tables import read_table
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe


def nearest_cash_points(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the ``count`` nearest banks or ATMs for each shop, excluding itself, with no distance limit.

    ``neighbour_no`` ranks by ascending distance, rounded to the millimetre. Ties are broken by lowest id.
    """
    nodes = read_table(spark, data_dir, "base_nodes")
    return nearest_nodes(
        nodes.where(is_shop()), nodes.where(is_cash_point()), count
    ).selectExpr(
        "node_id AS shop_id",
        "neighbour_no",
        "neighbour_id AS cash_point_id",
        "distance_m",
    )


def bank_surroundings(
    spark: SparkSession, data_dir: str, radius_m: float = 500.0
) -> DataFrame:
    """Count the other POIs within ``radius_m`` of each bank branch.

    Returns the total ``pois`` and counts of ``shops``, ``banks``, ``atms`` and distinct ``categories``.
    All counts are zero for a branch with no neighbours.
    """
    archive = MapArchive(spark, data_dir)
    predicates = {
        "pois": F.lit(True),
        "shops": is_shop(),
        "banks": has_amenity(["bank"]),
        "atms": has_amenity(["atm"]),
    }
    indicators = [
        (archive.is_poi & predicate).cast("bigint").alias(name)
        for name, predicate in predicates.items()
    ]
    columns = ["node_id", "lon", "lat", category().alias("category"), *indicators]
    totals = {name: F.sum(name) for name in predicates}
    tree = build_radius_tree(
        aggregate_sites(archive.base_pois(*columns), ["category"], **totals), radius_m
    )

    banks = archive.table("base_nodes").where(predicates["banks"]).select(columns)
    sites = aggregate_sites(banks).selectExpr("item_id AS site_id", "lon", "lat")
    partial_totals = search_within_radius(
        build_probes(sites, radius_m), tree
    ).partial_totals(list(predicates), by=["category"])
    sums = [total.alias(name) for name, total in totals.items()]
    profiles = (
        partial_totals.groupBy("site_id", "category")
        .agg(*sums)
        .groupBy("site_id")
        .agg(
            *sums,
            F.count("*").alias("categories"),
            F.expr("sum(if(category = 'bank', pois, 0)) AS alike"),
        )
    )
    # Co-located banks share one search. Subtract each bank's own counts, and its category if no other POI has it.
    self_counts = {name: F.col(name) for name in predicates} | {
        "categories": F.expr("if(found.alike = 1, pois, 0)")
    }
    site_profiles = sites.join(profiles, "site_id").select(
        "lon", "lat", F.struct(*profiles.columns).alias("found")
    )
    return banks.join(
        prepare_lookup_table(site_profiles), ["lon", "lat"], "left"
    ).select(
        "node_id",
        *(
            (F.zeroifnull(f"found.{name}") - self_count).alias(name)
            for name, self_count in self_counts.items()
        ),
    )


def duplicate_poi_groups(
    spark: SparkSession, data_dir: str, radius_m: float = 50.0
) -> DataFrame:
    """Group nearby POIs with the same category and name, marking the most recently edited as the survivor.

    These POIs are treated as duplicates of one place. Each group is a connected component of pairs within
    ``radius_m``, identified by its lowest node id. POIs without duplicates are omitted.
    """
    match_keys = ["category", "match_name"]
    pois = MapArchive(spark, data_dir).base_pois(
        "node_id",
        "edited_at",
        "lon",
        "lat",
        category().alias("category"),
        normalize_text(tag("name")).alias("match_name"),
    )
    clustered = density_clusters(
        pois.dropna(subset="match_name"), radius_m, min_nodes=1, keys=match_keys
    )
    members = checkpoint_dataframe(
        clustered.selectExpr("node_id", "edited_at", "cluster_id AS group_id")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.expr(
            "min_by(node_id, struct(-unix_micros(edited_at), node_id)) AS survivor_id"
        ),
    )
    return members.join(
        prepare_lookup_table(groups.where("group_size > 1")), "group_id"
    ).select("node_id", *groups.columns)


def shopping_districts(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0, min_shops: int = 5
) -> DataFrame:
    """Find shopping districts by density-based clustering (DBSCAN), ignoring postcode boundaries.

    ``is_core`` is true if at least ``min_shops`` shops, including the shop itself, are within ``radius_m``.
    Connected core shops and their neighbours form a district. All other shops get a null ``district_id``.
    """
    shops = (
        read_table(spark, data_dir, "base_nodes")
        .where(is_shop())
        .select("node_id", "lon", "lat")
    )
    return density_clusters(shops, radius_m, min_shops).selectExpr(
        "node_id", "is_core", "cluster_id AS district_id"
    )


def cash_point_site_selection(
    spark: SparkSession, data_dir: str, max_sites: int = 10, radius_m: float = 1_000.0
) -> DataFrame:
    """Greedily select supermarkets for new ATMs, maximising the number of newly covered shops at each step.

    A shop is covered if a bank, ATM or selected supermarket is within ``radius_m``. Returns one row per
    selected site, up to ``max_sites``, and stops early if no supermarket would cover another shop.
    """
    nodes = read_table(spark, data_dir, "base_nodes")
    shops = aggregate_sites(nodes.where(is_shop()))
    cash_point_tree = build_radius_tree(
        aggregate_sites(nodes.where(is_cash_point())), radius_m
    )
    probes = build_probes(
        shops.selectExpr("item_id AS site_id", "lon", "lat"), radius_m
    )
    covered_sites = distinct_matches(probes, cash_point_tree, ["site_id"]).toDF(
        "item_id"
    )
    supermarkets = nodes.where(tag("shop") == "supermarket")
    return greedy_cover(
        shops.join(covered_sites, "item_id", "left_anti"),
        supermarkets,
        radius_m,
        max_sites,
    )
