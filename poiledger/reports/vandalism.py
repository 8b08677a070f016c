"""A review queue of changesets to check for vandalism and faulty imports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.geometry import great_circle_m
from poiledger.functions.tags import category, tag
from poiledger.functions.text import normalize_text
from poiledger.operators.history import History, is_delete
from poiledger.operators.running import sum_before, with_running_aggregates
from poiledger.workspace import prepare_lookup_table, checkpoint_with_metrics

FAR_MOVE_M = 1_000
SCORE_STEPS = 1_000

# SQL predicates that classify an edit by comparing it with ``old``, the previous version.
SIGNALS = {
    "deleted_pois": "deleted AND old.poi IS NOT NULL",
    "deleted_others": "deleted AND old.poi IS NULL",
    "far_moves": f"NOT deleted AND moved_m > {FAR_MOVE_M}",
    "stripped_pois": "NOT deleted AND poi IS NULL AND old.poi IS NOT NULL",
    "retyped_pois": "poi.category <> old.poi.category",
    "renamed_pois": "poi.name <> old.poi.name",
}


def suspicious_changesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all changesets by how anomalous their deletions, moves and retagging are.

    See :func:`rank_changesets` for the scoring method and output columns.
    """
    archive = MapArchive(spark, data_dir)
    return rank_changesets(archive.history, archive.is_live_poi)


def rank_changesets(history: History, is_live_poi: Column) -> DataFrame:
    """Return ``rank``, ``score``, ``main_signal``, ``edits`` and per-signal counts for each changeset.

    The score sums, over all signals, how unlikely such a high count is given the feed-wide baseline
    rate (the exponent of the Chernoff bound). A changeset with a single deletion therefore scores low,
    as does a large import of ordinary edits. Tied scores share a rank.
    """
    poi_attributes = F.struct(
        category().alias("category"), normalize_text(tag("name")).alias("name")
    )
    poi = F.when(is_live_poi, poi_attributes).alias("poi")
    transitions = history.steps(
        "changeset_id",
        "datatype",
        "lon",
        "lat",
        is_delete().alias("deleted"),
        poi,
        base_wins=False,
    )
    counts = (
        transitions.where("datatype <> 'base'")
        .withColumn("moved_m", great_circle_m("old.lon", "old.lat", "lon", "lat"))
        .groupBy("changeset_id")
        .agg(
            F.count("*").alias("edits"),
            *(
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in SIGNALS.items()
            ),
        )
    )
    counts, totals = checkpoint_with_metrics(
        counts, **{name: f"coalesce(sum({name}), 0)" for name in ("edits", *SIGNALS)}
    )

    signal_scores = [
        F.struct(
            _anomaly_score(name, (totals[name] + 1) / (totals["edits"] + 2)).alias(
                "size"
            ),
            F.lit(name).alias("signal"),
        )
        for name in SIGNALS
    ]
    scored = counts.withColumn("surprises", F.array(*signal_scores)).selectExpr(
        *counts.columns,
        f"bigint(aggregate(surprises.size, 0D, (total, size) -> total + size) * {SCORE_STEPS}) AS points",
        "if(array_max(surprises).size > 0, array_max(surprises).signal, NULL) AS main_signal",
    )
    rank_offsets = with_running_aggregates(
        scored.groupBy("points").count(),
        [],
        "points",
        {"ahead": sum_before(F.col("count"))},
        backwards=True,
    )
    return scored.join(prepare_lookup_table(rank_offsets), "points").selectExpr(
        "changeset_id",
        "ahead + 1 AS rank",
        f"points / {SCORE_STEPS} AS score",
        "main_signal",
        "edits",
        *SIGNALS,
    )


def _anomaly_score(count_col: str, baseline_rate: float) -> Column:
    hits, edits = F.col(count_col), F.col("edits")
    misses = edits - hits
    divergence = hits * F.log(hits / (edits * baseline_rate)) + F.zeroifnull(
        misses * F.log(misses / (edits * (1 - baseline_rate)))
    )
    return F.when(hits > edits * baseline_rate, divergence).otherwise(0.0)
