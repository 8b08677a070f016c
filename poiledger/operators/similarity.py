"""Exact similarity join on character trigrams, using prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Each text's trigrams are sorted by ascending frequency. Two similar texts differ in few trigrams, so
their first shared trigram falls in a short prefix of both, and only those prefixes need to be joined.
When many texts share a trigram, its bucket is split on the next trigram they could have in common.

Most pairs in a bucket are still not similar. A bitmap filter prunes them during the bucket join
(Sandes, Teodoro and Melo, 2020), so only pairs near the threshold are shuffled and compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.functions.text import character_ngrams
from poiledger.operators.sets import union
from poiledger.workspace import (
    prepare_lookup_table,
    prepare_lookup_table_or_none,
    checkpoint_dataframe,
)

# A bucket is split if its pair count exceeds this multiple of the rows that splitting would add.
PAIRS_PER_ADDED_ROW = 16
# The two halves of a text's 128-bit bitmap, in which each token flips one bit.
BITMAP_COLUMNS = ("low_bits", "high_bits")


def similar_texts(
    df: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    pairs_per_added_row: float = PAIRS_PER_ADDED_ROW,
) -> DataFrame:
    """Find all pairs of distinct ``text`` values with equal ``keys`` and a Jaccard similarity of at least ``threshold``.

    Returns the ``keys``, ``text_a``, ``text_b`` (the greater in byte order) and ``similarity``.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    distinct_texts = df.select(*keys, "text").where(F.length("text") >= 3).distinct()
    trigrams = character_ngrams(F.col("text"), 3)
    texts = checkpoint_dataframe(
        distinct_texts.withColumns(
            {"text_id": F.monotonically_increasing_id(), "grams": trigrams}
        )
    )
    entries = _bucket_entries(
        _tokenize_by_rarity(texts, keys), threshold, pairs_per_added_row
    )
    return (
        _candidate_pairs(entries, threshold)
        .join(
            texts.selectExpr("text_id AS id_a", "text AS a", "grams AS grams_a", *keys),
            "id_a",
        )
        .join(
            texts.selectExpr("text_id AS id_b", "text AS b", "grams AS grams_b", *keys),
            ["id_b", *keys],
        )
        .withColumn("shared", F.array_size(F.array_intersect("grams_a", "grams_b")))
        .withColumn("united", F.expr("size(grams_a) + size(grams_b) - shared"))
        .where(f"shared * {denominator} >= united * {numerator}")
        .selectExpr(
            *keys,
            "least(a, b) AS text_a",
            "greatest(a, b) AS text_b",
            "shared / united AS similarity",
        )
    )


def _candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id_a`` and ``id_b`` for texts that share a bucket and pass the length and bitmap filters.

    A shared token flips the same bit in both bitmaps, so their Hamming distance is a lower bound on differing tokens.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    hamming_distance = " + ".join(
        f"bit_count(a.{column} ^ b.{column})" for column in BITMAP_COLUMNS
    )
    return (
        entries.alias("a")
        .join(entries.alias("b"), "bucket")
        .where(
            f"a.text_id < b.text_id AND least(a.size, b.size) * {denominator} >= greatest(a.size, b.size) * {numerator}"
        )
        .where(
            f"({hamming_distance}) * {denominator + numerator}L <= (a.size + b.size) * {denominator - numerator}L"
        )
        .selectExpr("a.text_id AS id_a", "b.text_id AS id_b")
        .distinct()
    )


def _tokenize_by_rarity(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each text's ``tokens`` (hashes of its keys and each trigram, rarest first) and :data:`BITMAP_COLUMNS`."""
    tokens = texts.select("text_id", *keys, F.explode("grams").alias("gram")).select(
        "text_id", F.xxhash64(*keys, "gram").alias("token")
    )
    tokens_with_counts = tokens.join(
        prepare_lookup_table(tokens.groupBy("token").count()), "token"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    bitmap = (
        F.expr(
            f"bit_xor(if(getbit(token, 6) = {index}, shiftleft(1L, int(token & 63)), 0L)) AS {column}"
        )
        for index, column in enumerate(BITMAP_COLUMNS)
    )
    return checkpoint_dataframe(
        tokens_with_counts.groupBy("text_id").agg(
            sorted_tokens.alias("tokens"), *bitmap
        )
    )


def _bucket_entries(
    tokenized: DataFrame, threshold: Fraction, pairs_per_added_row: float
) -> DataFrame:
    """Return ``bucket``, ``text_id``, ``size`` and :data:`BITMAP_COLUMNS`; any two similar texts share a bucket.

    Each entry tracks the index of its last token (``at``) and how many more tokens it may ``skip``.
    Indexing past the end yields the same null token for every text. A bucket that its last split
    did not halve contains highly similar texts and is not split again.
    """
    distance_numerator = threshold.denominator - threshold.numerator
    to_extend = tokenized.selectExpr(
        "*",
        "0L AS bucket",
        "double('inf') AS crowd",
        "-1 AS at",
        f"int(size(tokens) * {distance_numerator} div {threshold.denominator}) AS skip",
    )
    should_split = F.expr(
        f"count(*) / 2 * (count(*) - 1) > {pairs_per_added_row} * sum(skip + 1) AND count(*) <= min(crowd) / 2"
    )
    final_entries = []
    while True:
        entries = checkpoint_dataframe(
            to_extend.selectExpr("*", "explode(sequence(0, skip)) AS step").selectExpr(
                "xxhash64(bucket, get(tokens, at + 1 + step)) AS bucket",
                "text_id",
                "size(tokens) AS size",
                *BITMAP_COLUMNS,
                "crowd",
                "at + 1 + step AS at",
                "skip - step AS skip",
            )
        )
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("crowd"), should_split.alias("split")
        )
        oversized_buckets = prepare_lookup_table_or_none(
            bucket_stats.where("split").drop("split")
        )
        if oversized_buckets is None:
            return union([*final_entries, entries]).select(
                "bucket", "text_id", "size", *BITMAP_COLUMNS
            )
        final_entries.append(entries.join(oversized_buckets, "bucket", "left_anti"))
        to_extend = (
            entries.drop("crowd", *BITMAP_COLUMNS)
            .join(oversized_buckets, "bucket")
            .join(tokenized, "text_id")
        )
