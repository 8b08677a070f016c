"""Group near-duplicate documents using min-max hash LSH, verifying candidates on their full shingle sets.

Buckets are neither capped in size nor self-joined:

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. Each bucket member is compared with the bucket's leader, its most representative member. Leaders with many
   candidate pairs are salted to spread their comparisons across tasks.
3. A bucket whose members now form a single connected component is resolved, regardless of its size.
4. For the remaining buckets, an exact prefix filter finds all missing edges between components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiledger.llm.minmax_hash import MinMaxHash
from poiledger.llm.tables import ScratchDirectory, unique_column_name, with_row_key
from poiledger.operators.components import connected_components
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe

# A document in more pairs than this is a hot key, and its pairs are salted to avoid skew.
PAIRS_PER_SALT = 256


def near_duplicate_groups(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash(), similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest transitively linked ID) and ``kept`` per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    ``similarity``. Words are split on whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields a single shingle of all its words. Null and blank texts have no shingles and are never linked. Long
    texts are never truncated.

    The row with the smallest ``doc_id`` (nulls last) in each group is marked ``kept``. Identical rows are treated
    like any other duplicates, so only one of them is kept. Other columns are ignored, and empty input returns
    no rows.
    """
    keyed = with_row_key(documents.select("doc_id", "text"))
    return _compute_groups(keyed, hasher, similarity).drop("key")


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash(), similarity: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, preserving all columns."""
    key_col = unique_column_name(documents, "key")
    keyed = with_row_key(documents, key_col)
    groups = _compute_groups(
        keyed.select(F.col(key_col).alias("key"), "doc_id", "text"), hasher, similarity
    )
    duplicate_keys = prepare_lookup_table(
        groups.where(~F.col("kept")).select(F.col("key").alias(key_col))
    )
    return keyed.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _compute_groups(
    texts: DataFrame, hasher: MinMaxHash, similarity: float
) -> DataFrame:
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    with ScratchDirectory(texts.sparkSession, "near-duplicates") as scratch:
        sketched = texts.select("key", "doc_id", hasher.sketch("text").alias("sketch"))
        sketches = scratch.table(sketched.select("key", "doc_id", "sketch.*"))
        non_empty = sketches.where("size > 0")
        exact_edges = scratch.table(_exact_duplicate_edges(non_empty))
        deduplicated = non_empty.join(
            prepare_lookup_table(exact_edges.selectExpr("b AS key")), "key", "left_anti"
        )
        members = scratch.table(_bucket_members(deduplicated))

        candidates = texts.join(
            prepare_lookup_table(members.select("key").distinct()), "key"
        )
        shingle_sets = scratch.table(
            candidates.select("key", hasher.shingle_set("text").alias("shingles"))
        )
        leader_edges = scratch.table(
            _verify_pairs(_leader_pairs(members, threshold), shingle_sets, threshold)
        )

        unresolved = shingle_sets.join(
            prepare_lookup_table(_find_unresolved_documents(members, leader_edges)),
            "key",
        )
        prefixes = scratch.table(_rare_prefixes(unresolved, threshold))
        prefix_edges = scratch.table(
            _verify_pairs(
                _prefix_candidate_pairs(prefixes, threshold), shingle_sets, threshold
            )
        )
        return checkpoint_dataframe(
            _assign_components(
                sketches, exact_edges.union(leader_edges).union(prefix_edges)
            )
        )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return edges from the first document ``a`` with each shingle set to every other document ``b`` with that set."""
    digest_cols = ["size", "low", "high"]
    duplicate_groups = (
        sketches.groupBy(*digest_cols)
        .agg(F.min("key").alias("a"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        sketches.join(prepare_lookup_table(duplicate_groups), digest_cols)
        .where("key <> a")
        .selectExpr("a", "key AS b")
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents. ``company`` sums the sizes of a document's buckets."""
    entries = sketches.select("key", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = prepare_lookup_table(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    return entries.join(shared_buckets, "bucket").withColumn(
        "company", F.sum("members").over(Window.partitionBy("key"))
    )


def _leader_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    rank = F.struct((-F.col("company")).alias("solitude"), "size", "key")
    leaders = prepare_lookup_table(
        members.groupBy("bucket").agg(F.min(rank).alias("leader"))
    )
    sizes = [F.col("size"), F.col("leader.size")]
    can_match = _similarity_margin(F.least(*sizes), sizes[0] + sizes[1], threshold) >= 0
    candidates = members.join(leaders, "bucket").where(
        can_match & (F.col("key") != F.col("leader.key"))
    )
    return candidates.selectExpr("leader.key AS a", "key AS b").distinct()


def salt_pairs(
    pairs: DataFrame, shingle_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add salts ``a_share`` and ``b_share`` to ``pairs``, and replicate ``shingle_sets`` once per salt (``share``).

    A hot key's salt count is capped at about the square root of its pair count, so replicating its set stays cheap.
    """
    degrees = pairs.selectExpr("explode(array(a, b)) AS key").groupBy("key").count()
    required_salts = F.ceil(
        F.least(F.col("count") / PAIRS_PER_SALT, F.sqrt("count"))
    ).alias("shares")
    hot_keys = prepare_lookup_table(
        degrees.select("key", required_salts).where("shares > 1")
    )
    n_salts = F.coalesce("shares", F.lit(1))
    for side in "ab":
        salt = F.pmod(F.xxhash64("a", "b"), n_salts)
        pairs = (
            pairs.join(hot_keys.toDF(side, "shares"), side, "left")
            .withColumn(f"{side}_share", salt)
            .drop("shares")
        )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("share")
    return pairs, shingle_sets.join(hot_keys, "key", "left").select(
        "key", all_salts, "shingles"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    salted, shingle_sets = salt_pairs(checkpoint_dataframe(pairs), shingle_sets)
    # Join the leader's shingle set last to avoid shuffling it once per pair.
    for side in "ba":
        salted = salted.join(
            shingle_sets.toDF(side, f"{side}_share", f"of_{side}"),
            [side, f"{side}_share"],
        )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return salted.where(
        _similarity_margin(overlap, F.size("of_a") + F.size("of_b"), threshold) >= 0
    ).select("a", "b")


def _find_unresolved_documents(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``key`` and ``component`` for documents in buckets that still have an untested cross-component pair."""
    components = prepare_lookup_table(
        connected_components(edges).toDF("key", "component")
    )
    labelled = members.where("members > 2").join(components, "key", "left")
    labelled = labelled.select(
        "bucket", "key", F.coalesce("component", "key").alias("component")
    )
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return (
        labelled.join(prepare_lookup_table(unresolved_buckets), "bucket")
        .select("key", "component")
        .distinct()
    )


def _rare_prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each document's prefix: shingles that could be the rarest shared with a match (Xiao et al., WWW 2008).

    ``left`` counts the document's shingles that are at least as frequent, so it is an upper bound on the overlap.
    A document with enough unique text has an empty prefix, however many other documents share its boilerplate.
    """
    shingles = shingle_sets.select(
        "key",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = prepare_lookup_table(
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("key").orderBy(F.desc("holders"), "shingle")
    ranked = shingles.join(shared_shingles, "shingle").withColumn(
        "left", F.row_number().over(frequency_window)
    )
    return ranked.where(
        _similarity_margin(F.col("left"), F.col("size") + F.col("left"), threshold) >= 0
    ).drop("holders")


def _prefix_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all cross-component pairs that pass the overlap bounds, with the smaller set as ``a``, larger as ``b``.

    Documents are first joined to one summary row per component and size. This avoids enumerating pairs within
    their own component or with components that cannot meet the threshold.
    """
    smaller = prefixes.where(
        _similarity_margin(F.col("left"), 2 * F.col("size"), threshold) >= 0
    )
    smaller = smaller.selectExpr(
        "shingle",
        "key AS a",
        "component AS a_component",
        "size AS a_size",
        "left AS a_left",
    )
    group_cols = ["shingle", "a_component", "a_size"]
    summaries = prepare_lookup_table(
        smaller.groupBy(*group_cols).agg(F.max("a_left").alias("a_left"))
    )
    can_match = (
        _similarity_margin(
            F.least("left", "a_left"), F.col("size") + F.col("a_size"), threshold
        )
        >= 0
    )
    candidates = (
        prefixes.join(summaries, "shingle")
        .where("component <> a_component AND a_size <= size")
        .where(can_match)
    )
    return (
        candidates.drop("a_left")
        .join(smaller, group_cols)
        .where(can_match)
        .selectExpr("a", "key AS b")
        .distinct()
    )


def _assign_components(sketches: DataFrame, edges: DataFrame) -> DataFrame:
    components = checkpoint_dataframe(
        connected_components(edges).toDF("key", "component")
    )
    roots = sketches.join(
        prepare_lookup_table(components.where("key = component")), "key"
    )
    labelled = components.join(
        prepare_lookup_table(roots.selectExpr("component", "doc_id AS first_id")),
        "component",
    )
    return sketches.join(prepare_lookup_table(labelled), "key", "left").selectExpr(
        "key",
        "doc_id",
        "size AS n_shingles",
        "if(component IS NULL, doc_id, first_id) AS component_id",
        "coalesce(component, key) = key AS kept",
    )


def _similarity_margin(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Return an integer that is non-negative if and only if two sets with this overlap meet the Jaccard threshold."""
    overlap = overlap.cast("bigint")
    total_size = total_size.cast("bigint")
    return (
        overlap * threshold.denominator - (total_size - overlap) * threshold.numerator
    )
