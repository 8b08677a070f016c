"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def windows(tokens: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def shingles(text: str | None, ngram_size: int) -> frozenset:
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(windows(tokens, min(ngram_size, len(tokens))) if tokens else ())


def near_duplicate_groups(texts: dict[int, str | None], ngram_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, ngram_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if groups[a] is not groups[b] and 0 < 80 * max(
            len(set_a), len(set_b)
        ) <= 100 * min(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
                groups.update(
                    dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
                )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    ]


def remove_repeated_spans(
    texts: list[str | None], ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, removed word count and remaining words for each text."""
    counts = Counter(
        ngram for text in texts for ngram in windows(words(text), ngram_size)
    )
    results = []
    for tokens in map(words, texts):
        mask = np.zeros(len(tokens), bool)
        for start, ngram in enumerate(windows(tokens, ngram_size)):
            mask[start : start + ngram_size] |= counts[ngram] > 1
        results.append(
            (
                len(tokens),
                int(mask.sum()),
                [token for token, removed in zip(tokens, mask) if not removed],
            )
        )
    return results


def contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, contaminated word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := normalised_words(text):
            for ngram in windows(tokens, min(ngram_size, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for tokens in map(normalised_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (secret_type, *match.span(0 if whole_matches else group))
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def mixture_targets(
    sizes: dict, weights: dict, volume: Fraction, max_epochs: int
) -> dict:
    targets = {
        source: volume * sum(sizes.values()) * weights[source] / sum(weights.values())
        for source in sizes
    }
    capped = set()
    while over_cap := {
        source for source in sizes if targets[source] > max_epochs * sizes[source]
    }:
        excess = sum(
            targets[source] - max_epochs * sizes[source] for source in over_cap
        )
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        capped |= over_cap
        for source in sizes.keys() - capped:
            targets[source] += (
                excess
                * weights[source]
                / sum(weights[other] for other in sizes.keys() - capped)
            )
    return targets


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = (np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id]).sum(
        axis=1
    )
    return sorted(zip(ids, scores.tolist()), key=lambda pair: (-pair[1], pair[0]))[:k]
