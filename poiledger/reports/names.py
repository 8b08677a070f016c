"""Fuzzy matching and entity resolution on POI names, to detect misspellings and group branches into chains."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import category, tag
from poiledger.functions.text import normalize_text, is_not_blank, split_words
from poiledger.operators.components import connected_components
from poiledger.operators.similarity import similar_texts
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe

# Name suffixes that denote a legal form or a branch number.
LEGAL_FORMS = (
    "ag",
    "co",
    "eg",
    "ev",
    "gbr",
    "gmbh",
    "group",
    "gruppe",
    "inc",
    "kg",
    "ltd",
    "ohg",
    "se",
)
NAME_SUFFIXES = (*LEGAL_FORMS, "ii", "iii", "iv")
# A label is a typo only if its correction is at least this many times as frequent and both meet the minimum length.
TYPO_FREQUENCY_RATIO = 3
TYPO_MIN_LENGTH = 6
# Labels of at least this length use their halves as blocking keys, which takes linear time in the label length.
LONG_LABEL_LENGTH = 64


def approx_similar_names(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs of near-duplicate names within a category, as candidates for correction.

    Names are lowercased and trimmed before comparison. ``similarity`` is the Jaccard similarity of their
    trigram sets. Every pair at or above ``threshold`` is returned.
    """
    names = MapArchive(spark, data_dir).base_pois(
        category().alias("category"), normalize_text(tag("name")).alias("text")
    )
    return similar_texts(names, ["category"], threshold).toDF(
        "category", "name_a", "name_b", "similarity"
    )


def chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve POI name and operator variants into chains, to count branches per company.

    See :func:`resolve_chains` for the matching rules and output columns.
    """
    return resolve_chains(
        MapArchive(spark, data_dir).base_pois("node_id", "lon", "lat", "tags")
    )


def resolve_chains(pois: DataFrame, min_locations: int = 3) -> DataFrame:
    """Return one row per POI with its ``chain_id``, ``chain_name`` and ``branches``, a ``namesake_id``, or neither.

    A POI is labelled by its brand or operator, falling back to its name. A name is linked to the company
    that operates most POIs with that name; any other rare label is linked to a frequent one at edit
    distance 1. A connected component is a chain if it includes a company and spans at least ``min_locations``
    grid cells of about one kilometre. POIs that share only a name and category across that many cells may match
    by coincidence, so they only get a ``namesake_id``. Both ids are the group's minimum ``node_id``.
    """
    company = F.when(is_not_blank(tag("brand")), tag("brand")).otherwise(
        tag("operator")
    )
    pois = checkpoint_dataframe(
        pois.select(
            "node_id",
            category().alias("category"),
            tag("name").alias("name"),
            company.alias("operator"),
            F.expr("floor(lon * 64) * 100000 + floor(lat * 128) AS place"),
        ).withColumns(
            {
                "name_label": _normalize_label(F.col("name")),
                "operator_label": _normalize_label(F.col("operator")),
            }
        )
    )
    owners = _dominant_owners(pois)
    edges = owners.unionByName(
        _typo_corrections(pois).join(owners, "label", "left_anti")
    )
    components = connected_components(
        edges.selectExpr("xxhash64(label) AS a", "xxhash64(belongs_to) AS b")
    )
    members = checkpoint_dataframe(
        pois.where("coalesce(operator_label, name_label) IS NOT NULL")
        .withColumn("vertex", F.expr("xxhash64(coalesce(operator_label, name_label))"))
        .join(prepare_lookup_table(components), "vertex", "left")
        .selectExpr(
            "node_id",
            "place",
            "category",
            "coalesce(component, vertex) AS chain",
            "operator_label IS NOT NULL AS is_company",
            "trim(if(operator_label IS NULL, name, operator)) AS spelling",
        )
    )

    def find_multi_location_groups(*keys: str) -> DataFrame:
        groups = members.groupBy(*keys).agg(
            F.min("node_id").alias("chain_id"),
            F.count("*").alias("branches"),
            F.count_distinct("place").alias("places"),
        )
        return groups.where(F.col("places") >= min_locations)

    chain_names = (
        members.where("is_company")
        .groupBy("chain", "spelling")
        .count()
        .groupBy("chain")
        .agg(F.expr("min_by(spelling, struct(-count, spelling)) AS chain_name"))
    )
    same_name_groups = find_multi_location_groups("chain", "category").join(
        chain_names, "chain", "left_anti"
    )
    same_name_groups = prepare_lookup_table(
        same_name_groups.selectExpr("chain", "category", "chain_id AS namesake_id")
    )
    assignments = members.join(
        prepare_lookup_table(
            find_multi_location_groups("chain").join(chain_names, "chain")
        ),
        "chain",
        "left",
    )
    assignments = assignments.join(
        same_name_groups, ["chain", "category"], "left"
    ).drop("category")
    return pois.join(assignments, "node_id", "left").select(
        "node_id",
        "category",
        "name",
        "operator",
        "chain_id",
        "chain_name",
        "branches",
        "namesake_id",
    )


def _normalize_label(text: Column) -> Column:
    """Normalize text to lowercase letters and digits, stripping legal forms and branch numerals; null if empty."""
    without_suffixes = F.regexp_replace(
        F.array_join(split_words(text), " "),
        rf"(?: (?:{'|'.join(NAME_SUFFIXES)})\b)++\z",
        "",
    )
    return F.nullif(F.replace(without_suffixes, F.lit(" ")), F.lit(""))


def _dominant_owners(pois: DataFrame) -> DataFrame:
    """Map each name to the company with a majority of its company-tagged POIs and at least 20% of all its POIs.

    The second condition prevents a generic name such as "Kiosk" from mapping to a company tagged only once.
    """
    return (
        pois.groupBy(F.col("name_label").alias("label"), "operator_label")
        .count()
        .withColumn("operated", F.expr("if(operator_label IS NULL, 0, count)"))
        .groupBy("label")
        .agg(
            F.expr("max_by(operator_label, operated) AS belongs_to"),
            F.expr(
                "2 * max(operated) > sum(operated) AND 5 * max(operated) >= sum(count) AS is_clear"
            ),
        )
        .where("is_clear AND label <> belongs_to")
        .drop("is_clear")
    )


def _typo_corrections(pois: DataFrame) -> DataFrame:
    """Map each rare label to a frequent label at edit distance 1 that has the same most common category.

    Two such labels are equal after deleting at most one character from each, and they share half of the
    shorter label. These deletion variants and halves serve as blocking keys. Labels are compared only with
    the most frequent label in each block, which avoids all-pairs comparisons.
    """
    labels = (
        pois.selectExpr(
            "category",
            "explode(array_distinct(array(name_label, operator_label))) AS label",
        )
        .where(F.length("label") >= TYPO_MIN_LENGTH)
        .groupBy("label", "category")
        .count()
        .groupBy("label")
        .agg(
            F.sum("count").alias("uses"),
            F.expr("max_by(category, struct(count, category)) AS category"),
        )
    )
    deletion_variant = "left(label, at) || substr(label, at + 2)"
    deletion_keys = f"transform(sequence(0, length(label)), at -> xxhash64(category, {deletion_variant}))"
    prefix_suffix_keys = """flatten(transform(array(length(label) - 1, length(label)), size -> array(
        xxhash64(category, size, left(label, int(size / 2))),
        xxhash64(category, -size, right(label, int(size / 2))))))"""
    blocking_keys = f"""concat(if(length(label) <= {LONG_LABEL_LENGTH}, {deletion_keys}, array()),
                           if(length(label) >= {LONG_LABEL_LENGTH}, {prefix_suffix_keys}, array()))"""
    keyed_labels = checkpoint_dataframe(
        labels.selectExpr(
            "label", "uses", f"explode(array_distinct({blocking_keys})) AS form"
        )
    )
    top_label_per_block = keyed_labels.groupBy("form").agg(
        F.max(F.struct("uses", "label")).alias("best")
    )
    is_rare = F.expr(f"best.uses >= {TYPO_FREQUENCY_RATIO} * uses")
    return (
        keyed_labels.join(top_label_per_block, "form")
        .where(F.when(is_rare, _is_one_edit_apart(F.col("label"), F.col("best.label"))))
        .groupBy("label")
        .agg(F.max("best")["label"].alias("belongs_to"))
    )


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two distinct strings have edit distance 1.

    Compares the suffixes after the first mismatch, because ``levenshtein`` takes quadratic time.
    """
    mismatch_pos = F.array_position(
        F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)), False
    ).cast("int")
    suffix_a = F.substr(a, mismatch_pos + 1)
    suffix_b = F.substr(b, mismatch_pos + 1)
    return (
        (suffix_a == suffix_b)
        | (suffix_a == F.substr(b, mismatch_pos))
        | (F.substr(a, mismatch_pos) == suffix_b)
    )
