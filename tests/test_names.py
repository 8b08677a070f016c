"""Tests for fuzzy name matching and chain resolution. All company names are fictional."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest

from poiledger.operators.similarity import PAIRS_PER_ADDED_ROW, similar_texts
from poiledger.reports.names import chain_resolution
from tests.support import brute_force
from tests.support.archives import make_edit, write_archive
from tests.support.frames import assert_rows_equal, create_df, collect_dicts


@pytest.mark.parametrize(
    ("threshold", "pairs_per_added_row"),
    [(Fraction(4, 5), PAIRS_PER_ADDED_ROW), (Fraction(4, 5), 0), (Fraction(3, 5), 0)],
    ids=["whole buckets", "split buckets", "lower threshold"],
)
def test_similar_texts_matches_brute_force_jaccard(
    spark, threshold, pairs_per_added_row
):
    rng = random.Random(11)
    prefixes = ["", "the old corner bakery ", "🥨 markt "]
    rows = {
        (
            rng.choice("xy"),
            rng.choice(prefixes) + "".join(rng.choices("ab", k=rng.randint(1, 9))),
        )
        for _ in range(500)
    }
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for _, text in rows
    }
    expected = []
    for (kind, a), (other_kind, b) in combinations(sorted(rows), 2):
        intersection_size = len(trigrams[a] & trigrams[b])
        union_size = len(trigrams[a] | trigrams[b])
        if (
            kind == other_kind
            and intersection_size
            and Fraction(intersection_size, union_size) >= threshold
        ):
            expected.append((kind, a, b, intersection_size / union_size))
    texts_df = create_df(spark, [*rows, *rows, ("x", None)], "kind string, text string")
    assert_rows_equal(
        similar_texts(texts_df, ["kind"], threshold, pairs_per_added_row), expected
    )


def test_dissimilar_candidate_pairs_are_not_shuffled(spark, capsys):
    syllables = [
        "bral",
        "dov",
        "fenz",
        "gna",
        "jorm",
        "kelv",
        "morv",
        "nask",
        "quen",
        "trum",
        "welk",
        "zorb",
    ]
    names = [
        ("x", f"{''.join(parts)} bakery") for parts in product(syllables, repeat=3)
    ]
    pairs_df = similar_texts(
        create_df(spark, names, "kind string, text string"), ["kind"], Fraction(4, 5)
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for _, name in names
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        ("x", *pair) for pair in scored_pairs if pair[2] >= 0.8
    ]

    pairs_df.explain("formatted")
    stage_row_counts = re.findall(
        r"QueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, stage_row_counts)) < 10 * len(names)


def test_chain_resolution_handles_spelling_variants_and_missing_operators(
    spark, tmp_path
):
    talbank = [{"name": "Talbank Filiale", "operator": "Talbank AG"}] * 4 + [
        {"name": "Geldautomat", "operator": " TALBANK gmbh"},
        {"name": "talbank-filiale II"},
        {"name": "Talbank Filale"},
        {"brand": "Tal Bank", "operator": "Erika Beispiel"},
    ]
    bakeries = [{"name": "Brotfreund"}] * 3
    unmatched = [
        {"name": "Talbank Filiale", "operator": "Bergkasse eG"},
        {"name": "Einzelladen"},
        {"name": "!?"},
        {},
    ]
    unmatched += [
        {"name": "Am Markt", "shop": shop_type}
        for shop_type in ("books", "shoes", "toys")
    ]
    pois = [
        (10 + i / 10, tags) for i, tags in enumerate(talbank + bakeries + unmatched)
    ]
    pois += [(9.0, {"name": "Dreimal kartiert"})] * 3
    nodes = [
        make_edit(i, 1, lon=lon, tags=[("shop", "x"), *tags.items()])
        for i, (lon, tags) in enumerate(pois)
    ]

    chains_df = chain_resolution(spark, write_archive(tmp_path, base_nodes=nodes))
    expected = (
        [(0, "Talbank AG", 8, None)] * 8
        + [(None, None, None, 8)] * 3
        + [(None,) * 4] * 10
    )
    assert_rows_equal(
        chains_df.drop("category", "name", "operator"),
        [(i, *row) for i, row in enumerate(expected)],
    )


def test_chain_resolution_matches_typos_in_labels_of_any_length(spark, tmp_path):
    operators, expected = [], []
    for length in (63, 64, 65, 60_000):
        label = "".join(random.Random(length).choices("abcdefgh", k=length))
        expected += [len(operators)] * 6 + [None]
        operators += [label] * 3 + [
            label[1:],
            f"{label}x",
            f"{label[:30]}x{label[31:]}",
            f"{label[:-2]}xx",
        ]
    nodes = [
        make_edit(i, 1, lon=i / 10, tags=[("shop", "x"), ("operator", text)])
        for i, text in enumerate(operators)
    ]
    chains_df = chain_resolution(spark, write_archive(tmp_path, base_nodes=nodes))
    assert_rows_equal(chains_df.select("node_id", "chain_id"), enumerate(expected))


def test_chain_resolution_covers_all_pois_without_splitting_operators(spark, data_dir):
    rows = collect_dicts(chain_resolution(spark, data_dir))
    assert sorted(row["node_id"] for row in rows) == sorted(
        poi["node_id"] for poi in brute_force.load_pois(data_dir)
    )
    branches = [row for row in rows if row["chain_id"] is not None]
    chain_sizes = Counter(row["chain_id"] for row in branches)
    assert branches and all(
        row["branches"] == chain_sizes[row["chain_id"]] >= 3 for row in branches
    )
    operator_chain_pairs = {
        (row["operator"], row["chain_id"])
        for row in rows
        if (row["operator"] or "").strip()
    }
    assert len(operator_chain_pairs) == len(dict(operator_chain_pairs))
