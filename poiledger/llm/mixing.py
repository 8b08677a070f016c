"""Mix data sources according to target weights, with exact word budgets.

Each document gets a hash-based sort key. A source's documents are range-partitioned and sorted by this key, and
a cumulative word count is computed across the ranges. The source is repeated for whole epochs, and the last
epoch is truncated where the cumulative count reaches the budget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiledger.llm.tables import unique_column_name, with_row_key
from poiledger.llm.words import word_count
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixConfig:
    #: Total word count of the mix, as a multiple of the input word count.
    volume: float = 1.0
    #: Maximum number of passes over a source. Any shortfall is redistributed to the other sources by weight.
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError("volume and max_epochs must not be negative")


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each row, given a table of ``source`` and ``weight``.

    Each output row has ``doc_id``, ``source``, ``size`` (whitespace-delimited word count), ``source_size``, the
    source's ``target``, ``words_before`` (word offset within an epoch) and ``taken`` (sampled words, including
    repeats). A source's ``taken`` values sum to its target, rounded to a whole word. The plan is deterministic.

    A null source is treated like any other. Sources without a positive weight are not sampled, and multiple
    weights for one source are summed. Null and blank texts have size 0; long texts are counted in full. Every row
    is a separate document, even with a null or duplicate ``doc_id``, and hash ties are broken by ``doc_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    plan = _build_plan(
        with_row_key(documents.select("doc_id", "source", "text")), weights, config
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "words_before", "taken"
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Apply :func:`plan_mix`, emitting each document with all its columns once per epoch that samples from it.

    At most one row per source has its ``text`` truncated. Only the per-source cutoffs are joined to the texts,
    so the texts are not shuffled.
    """
    key_col, cutoff_col, epoch_col = (
        unique_column_name(documents, name) for name in ("key", "cut", "epoch")
    )
    keyed = with_row_key(documents, key_col)
    plan = _build_plan(
        keyed.select(F.col(key_col).alias("key"), "doc_id", "source", "text"),
        weights,
        config,
    )
    remaining_words = F.col("rest") - F.col("words_before")
    cutoff_rows = plan.where((remaining_words > 0) & (remaining_words <= F.col("size")))
    word_limit = (
        F.when(remaining_words < F.col("size"), remaining_words)
        .cast("int")
        .alias("words")
    )
    cutoffs = prepare_lookup_table(
        cutoff_rows.select(
            F.struct("source", "epochs", "place", word_limit).alias(cutoff_col)
        )
    )

    cutoff = F.col(cutoff_col)
    sort_key = _shuffle_key(F.col(key_col), config.seed)
    joined = keyed.where(F.col("text").rlike(WORD_CHAR_PATTERN)).join(
        cutoffs, F.col("source").eqNullSafe(cutoff["source"])
    )
    n_copies = cutoff["epochs"] + (sort_key <= cutoff["place"]).cast("bigint")
    repeated = joined.withColumn(
        epoch_col, F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)))
    )
    should_truncate = (
        (F.col(epoch_col) > cutoff["epochs"])
        & (sort_key == cutoff["place"])
        & cutoff["words"].isNotNull()
    )
    truncated = F.array_join(
        F.slice(
            F.split("text", f"(?<={WORD_CHAR_PATTERN})(?!{WORD_CHAR_PATTERN})"),
            1,
            cutoff["words"],
        ),
        "",
    )
    return repeated.withColumn(
        "text", F.when(should_truncate, truncated).otherwise(F.col("text"))
    ).drop(key_col, cutoff_col, epoch_col)


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign weights from ``weight_cycle`` to the sources round-robin, in code point order with null last."""
    sources = documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    indexed = checkpoint_dataframe(
        sources.withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partitions = indexed.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("row").alias("first")
    )
    offset = F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.col("first")
    weight_index = (F.col("row") + F.col("shift")) % len(weight_cycle)
    weight = F.get(F.array(*map(F.lit, weight_cycle)), weight_index.cast("int")).alias(
        "weight"
    )
    return indexed.join(
        prepare_lookup_table(partitions.select("part", offset.alias("shift"))), "part"
    ).select("source", weight)


def _build_plan(texts: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    sizes = checkpoint_dataframe(
        texts.select("key", "doc_id", "source", word_count("text").alias("size"))
    )
    budgets = _compute_source_budgets(sizes, weights, config)
    with_sort_key = _join_on_source(sizes, budgets).withColumn(
        "place", _shuffle_key(F.col("key"), config.seed)
    )
    # Use sqrt(n) ranges so both levels of the cumulative sum have small windows, even for a skewed source.
    hash_fraction = F.col("place.lot") / 2.0**64 + 0.5
    bucketed = with_sort_key.withColumn(
        "range", F.floor(hash_fraction * F.ceil(F.sqrt("documents")))
    )
    range_totals = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("range")
    ) - F.col("size")
    offset_in_range = F.sum("size").over(
        Window.partitionBy("source", "range").orderBy("place")
    ) - F.col("size")
    plan = _join_on_source(
        bucketed,
        range_totals.select("source", "range", range_offset.alias("earlier")),
        "range",
    )
    plan = plan.withColumn("words_before", F.col("earlier") + offset_in_range)
    last_epoch_words = F.least(
        "size", F.greatest(F.col("rest") - F.col("words_before"), F.lit(0))
    )
    return plan.withColumn("taken", F.col("epochs") * F.col("size") + last_epoch_words)


def _compute_source_budgets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` plus ``rest`` words of a last epoch."""
    combined = sizes.selectExpr(
        "source", "size", "1L AS documents", "0D AS weight"
    ).unionByName(
        weights.where("weight > 0").selectExpr(
            "source", "0L AS size", "0L AS documents", "double(weight) AS weight"
        )
    )
    totals = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum("documents").alias("documents"),
        F.sum("weight").alias("weight"),
    )
    sources = checkpoint_dataframe(
        totals.withColumn("cap", F.col("source_size") * float(config.max_epochs))
    )
    target = F.least("cap", F.col("weight") * _words_per_weight(sources, config.volume))
    budgets = sources.withColumns({"target": target, "budget": F.floor(target + 0.5)})
    budgets = budgets.withColumn(
        "epochs", F.expr("greatest(budget - 1, 0) div greatest(source_size, 1)")
    )
    return budgets.selectExpr(
        "source",
        "source_size",
        "documents",
        "target",
        "epochs",
        "budget - epochs * source_size AS rest",
    )


def _words_per_weight(sources: DataFrame, volume: float) -> float:
    """Compute the word budget per unit of weight by water-filling.

    The shortfall of capped sources is redistributed to the others until no further source reaches its cap.
    """
    rate = 0.0
    while True:
        is_uncapped = F.col("cap") > F.col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, F.col("cap"))),
            F.sum(F.when(is_uncapped, F.col("weight"))),
        ).first()
        next_rate = (
            (total_words * volume - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _shuffle_key(key: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), key).alias("lot"), key.alias("key"))


def _join_on_source(df: DataFrame, lookup: DataFrame, *join_keys: str) -> DataFrame:
    """Join on ``source`` and ``join_keys`` using null-safe equality."""
    join_keys = ("source", *join_keys)
    lookup = prepare_lookup_table(
        lookup.withColumnsRenamed({key: f"its_{key}" for key in join_keys})
    )
    conditions = [F.col(key).eqNullSafe(F.col(f"its_{key}")) for key in join_keys]
    return df.join(lookup, conditions).drop(*(f"its_{key}" for key in join_keys))
