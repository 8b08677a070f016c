"""The suspicious changeset report must rank injected vandalism first."""

from collections import Counter

from poiledger.reports.vandalism import suspicious_changesets
from tests.support import brute_force
from tests.support.archives import make_edit, write_archive
from tests.support.frames import collect_dicts


def test_injected_vandalism_ranks_above_normal_edits(spark, tmp_path):
    changes = [
        make_edit(node_id, 2, changeset_id=1_000 + node_id // 3, lon=13.1251)
        for node_id in range(300)
    ]
    changes += [
        make_edit(node_id, 1, "create", changeset_id=1)
        for node_id in range(5_000, 6_000)
    ]
    changes += [make_edit(300, 2, "delete", changeset_id=2)] * 50
    changes += [
        make_edit(node_id, 2, "delete", changeset_id=3, tags=None)
        for node_id in range(310, 350)
    ]
    changes += [
        make_edit(node_id, 2, changeset_id=4, lon=0.0, lat=0.0)
        for node_id in range(350, 370)
    ]
    changes += [
        make_edit(node_id, 2, changeset_id=5, tags=[("shop", "spam")])
        for node_id in range(370, 380)
    ]
    archive = write_archive(
        tmp_path,
        base_nodes=[make_edit(node_id, 1) for node_id in range(400)],
        node_changes=changes,
    )

    ranked_rows = sorted(
        collect_dicts(suspicious_changesets(spark, archive)),
        key=lambda row: row["rank"],
    )
    top_rows = [
        (row["rank"], row["changeset_id"], row["main_signal"], row[row["main_signal"]])
        for row in ranked_rows[:4]
    ]
    assert top_rows == [
        (1, 3, "deleted_pois", 40),
        (2, 4, "far_moves", 20),
        (3, 5, "retyped_pois", 10),
        (4, 2, "deleted_pois", 1),
    ]
    assert {
        (row["rank"], row["score"], row["main_signal"]) for row in ranked_rows[4:]
    } == {(5, 0, None)}


def test_all_changesets_are_ranked_by_score(spark, data_dir):
    rows = collect_dicts(suspicious_changesets(spark, data_dir))
    edit_counts = Counter(
        row["changeset_id"] for row in brute_force.load_nodes(data_dir, "node_changes")
    )
    assert sorted((row["changeset_id"], row["edits"]) for row in rows) == sorted(
        edit_counts.items()
    )
    scores = sorted((row["score"] for row in rows), reverse=True)
    assert all(row["rank"] == scores.index(row["score"]) + 1 for row in rows)
