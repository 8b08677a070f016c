"""Reports on POI supply by postcode and category, and on attribute completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import (
    category,
    has_amenity,
    is_cash_point,
    is_shop,
    is_wheelchair_accessible,
    preferred_name,
    tag,
)
from poiledger.functions.text import normalize_text, is_not_blank
from poiledger.operators.areas import filter_points_in_areas
from poiledger.workspace import checkpoint_with_metrics

MAX_TYPING_ERRORS = 2


def postcode_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops, cash points and pharmacies per postcode, including postcodes with none.

    ``residents`` is summed over a postcode's areas. ``cash_points_per_10k`` is null if the population is
    zero or unknown.
    """
    archive = MapArchive(spark, data_dir)
    predicates = {
        "shops": is_shop(),
        "cash_points": is_cash_point(),
        "pharmacies": has_amenity(["pharmacy"]),
    }
    nodes = (
        archive.table("base_nodes")
        .withColumns(predicates)
        .where(" OR ".join(predicates))
        .select("lon", "lat", *predicates)
    )
    counts = (
        filter_points_in_areas(nodes, archive.areas)
        .groupBy("plz")
        .agg(*(F.count_if(name).alias(name) for name in predicates))
    )
    postcodes = (
        archive.table("postcode_areas")
        .groupBy("plz")
        .agg(F.sum("residents").alias("residents"))
    )
    return (
        postcodes.join(counts, "plz", "left")
        .fillna(0, list(predicates))
        .withColumn(
            "cash_points_per_10k", F.expr("try_divide(10000 * cash_points, residents)")
        )
    )


def top_categories_per_postcode(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the most common POI categories per postcode, with their ``lift`` over the national share.

    ``share`` is the category's fraction of the postcode's POIs, and a ``lift`` of 1 is the national average.
    Ties are broken by category name.
    """
    archive = MapArchive(spark, data_dir)
    pois = filter_points_in_areas(
        archive.base_pois("lon", "lat", category().alias("category")), archive.areas
    )
    counts = pois.groupBy("plz", "category").agg(F.count("*").alias("pois"))
    counts, metrics = checkpoint_with_metrics(counts, total="coalesce(sum(pois), 1)")
    rank_window = Window.partitionBy("plz").orderBy(F.desc("pois"), "category")
    share = F.col("pois") / F.col("in_postcode")
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .join(counts.groupBy("plz").agg(F.sum("pois").alias("in_postcode")), "plz")
        .join(
            counts.groupBy("category").agg(
                (F.sum("pois") / metrics["total"]).alias("national")
            ),
            "category",
        )
        .select(
            "plz",
            "place",
            "category",
            "pois",
            share.alias("share"),
            (share / F.col("national")).alias("lift"),
        )
    )


def bank_operator_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's share of banks and ATMs per postal region, and the region's market concentration.

    A region is the first two digits of a postcode. Sites without an operator are excluded.
    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares), which is 1 for a monopoly.
    """
    archive = MapArchive(spark, data_dir)
    cash_points = archive.table("base_nodes").where(is_cash_point())
    operator_sites = cash_points.select(
        "lon", "lat", normalize_text(tag("operator")).alias("operator")
    ).dropna()
    counts = (
        filter_points_in_areas(operator_sites, archive.areas)
        .groupBy(F.substring("plz", 1, 2).alias("postal_region"), "operator")
        .agg(F.count("*").alias("sites"))
    )
    regions = counts.groupBy("postal_region").agg(
        F.expr("sum(sites) AS total"),
        F.expr("sum(pow(sites, 2)) / pow(sum(sites), 2) AS concentration"),
    )
    return counts.join(regions, "postal_region").selectExpr(
        *counts.columns, "sites / total AS share", "concentration"
    )


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of POIs with a name, address, opening hours, operator and wheelchair tag, per category.

    Blank values count as missing, and an address requires a street, city and postcode.
    ``wheelchair_share`` is the share of POIs that the change log flags as accessible.
    """
    has_street, has_city, has_postcode = (
        is_not_blank(tag(f"addr:{part}")) for part in ("street", "city", "postcode")
    )
    predicates = {
        "name_share": is_not_blank(preferred_name()),
        "address_share": has_street & has_city & has_postcode,
        "hours_share": is_not_blank(tag("opening_hours")),
        "operator_share": is_not_blank(tag("operator")),
        "wheelchair_known_share": is_not_blank(tag("wheelchair")),
        "wheelchair_share": is_wheelchair_accessible(),
    }
    pois = MapArchive(spark, data_dir).base_pois(category().alias("category"), "tags")
    shares = (
        F.avg(predicate.cast("int")).alias(name)
        for name, predicate in predicates.items()
    )
    return pois.groupBy("category").agg(F.count("*").alias("pois"), *shares)


def amenity_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amenity list with the observed values to find unused entries and likely misspellings.

    ``kept_nodes`` counts how many of a value's ``nodes`` qualify as POIs. For an unlisted value,
    ``near_listed`` is the closest listed value within a Levenshtein distance of 2, such as between
    ``arts_centre`` and ``arts_center``.
    """
    archive = MapArchive(spark, data_dir)
    amenity_counts = (
        archive.table("base_nodes")
        .select(tag("amenity").alias("amenity"), archive.is_poi.alias("kept"))
        .dropna()
        .groupBy("amenity")
        .agg(F.count("*").alias("nodes"), F.count_if("kept").alias("kept_nodes"))
    )
    listed_amenities = (
        archive.table("poi_amenities").distinct().withColumn("listed", F.lit(True))
    )

    def score_fuzzy_match(candidate: Column) -> Column:
        distance = F.levenshtein("amenity", candidate, MAX_TYPING_ERRORS)
        return F.when(distance >= 0, F.struct(distance, candidate.alias("value")))

    closest_match = F.array_min(
        F.transform(
            F.lit(list(archive.amenities)).cast("array<string>"), score_fuzzy_match
        )
    )["value"]
    coverage = (
        listed_amenities.join(amenity_counts, "amenity", "full").fillna(0).fillna(False)
    )
    return coverage.withColumn("near_listed", F.when(~F.col("listed"), closest_match))
