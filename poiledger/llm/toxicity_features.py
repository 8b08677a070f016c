"""Dense features and lexicons for the toxicity classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from poiledger.llm.arrays import HashSet, group_sums, mix64, raw_bytes
from poiledger.llm.words import (
    ALPHANUMERIC_TABLE,
    ASCII_SYMBOLS,
    WHITE_SPACE,
    TokenizedTexts,
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself yourselves u ur du dich dir dein deine euch tu te toi ton vous votre tú usted ustedes"
# A term's weight is a log odds ratio. Each threshold defines a lexicon of the terms at or above it.
LEXICON_WEIGHTS = (2.0, 3.0, 4.5)
# Lengths of the word prefixes used as stems to match inflected forms.
STEM_BYTES = (5, 7)
PROXIMITY_WORDS = 5
PASSAGE_WORDS = 100

# Digits and symbols substituted for letters to evade filters (leetspeak).
_DEOBFUSCATION_TABLE = ALPHANUMERIC_TABLE.translate(
    bytes.maketrans(b"013457", b"oieast")
)
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}
_OBFUSCATION_CHARS = b"013457@$!*"


@dataclass(frozen=True)
class Lexicon:
    terms: HashSet
    weights: np.ndarray


def split_terms(texts: pa.Array) -> tuple[TokenizedTexts, list[np.ndarray]]:
    """Return the lowercased, deobfuscated words, along with the hashes of each word and its stems."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]", " "
    )
    for symbol, letter in _SYMBOL_SUBSTITUTIONS.items():
        texts = pc.replace_substring_regex(texts, rf"\{symbol}([a-z])", rf"{letter}\1")
    words = TokenizedTexts(texts, _DEOBFUSCATION_TABLE)
    return words, [
        words.hashes(),
        *(mix64(words.heads(size) | np.uint64(size << 56)) for size in STEM_BYTES),
    ]


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature vector per text: length, lexicon densities, second-person proximity and style rates."""
    words, term_hashes = split_terms(texts)
    n_words = np.maximum(words.counts, 1)
    features = [np.log(n_words)]
    max_weights = np.zeros(len(words.starts))
    for hashes in term_hashes:
        hits, term_indices = lexicon.terms.find(hashes)
        rows = words.text_of(hits)
        weights = lexicon.weights[term_indices]
        max_weights[hits] = np.maximum(max_weights[hits], weights)
        is_run_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(term_indices, prepend=-1) != 0
        )
        for threshold in LEXICON_WEIGHTS:
            features.append(
                np.bincount(rows, weights >= threshold, len(n_words)) / n_words
            )
            # Smoothed density, robust to a single hit in a short text and to consecutive hits on the same term.
            features.append(
                np.bincount(rows, is_run_start & (weights >= threshold), len(n_words))
                / (n_words + PASSAGE_WORDS)
            )
    abuse_indices = np.flatnonzero(max_weights >= LEXICON_WEIGHTS[1])
    # Low-weight terms are mostly noise, so the second sum counts only the weight above the lowest threshold.
    word_scores = (max_weights**2, np.maximum(max_weights - LEXICON_WEIGHTS[0], 0))
    features += [
        group_sums(scores, words.bounds) / (n_words + PASSAGE_WORDS)
        for scores in word_scores
    ]
    features.append(_max_passage_abuse(words, abuse_indices))
    features += [
        count / n_words
        for count in _second_person_features(words, term_hashes[0], abuse_indices)
    ]
    return np.column_stack([*features, *_style_features(texts, n_words)])


def _max_passage_abuse(words: TokenizedTexts, abuse_indices: np.ndarray) -> np.ndarray:
    """Return each text's highest abusive word count in any passage, so long texts do not dilute a short attack."""
    rows = words.text_of(abuse_indices)
    window_ends = np.minimum(abuse_indices + PASSAGE_WORDS, words.bounds[rows + 1])
    max_counts = np.zeros(len(words.counts))
    np.maximum.at(
        max_counts,
        rows,
        np.searchsorted(abuse_indices, window_ends) - np.arange(len(abuse_indices)),
    )
    return max_counts


def _second_person_features(
    words: TokenizedTexts, hashes: np.ndarray, abuse_indices: np.ndarray
) -> list[np.ndarray]:
    """Count each text's second-person pronouns and the abusive words that occur near one."""
    pronouns, _ = HashSet(
        np.sort(
            TokenizedTexts(
                pa.array([SECOND_PERSON_PRONOUNS]), _DEOBFUSCATION_TABLE
            ).hashes()
        )
    ).find(hashes)
    rows = words.text_of(abuse_indices)
    window_starts = np.maximum(abuse_indices - PROXIMITY_WORDS, words.bounds[rows])
    window_ends = np.minimum(
        abuse_indices + PROXIMITY_WORDS + 1, words.bounds[rows + 1]
    )
    is_near_pronoun = np.searchsorted(pronouns, window_ends) > np.searchsorted(
        pronouns, window_starts
    )
    return [
        np.diff(np.searchsorted(pronouns, words.bounds)),
        np.bincount(rows, is_near_pronoun, len(words.counts)),
    ]


def _style_features(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    """Return per-byte rates of uppercase and punctuation, and per-word rates of ``!?`` and mid-word obfuscation."""
    data, offsets = raw_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    non_letters = np.flatnonzero(~is_letter & (data > ord(" ")) & (data < 0x80))

    def find_non_letters(byte_values: bytes) -> np.ndarray:
        return non_letters[
            np.isin(data[non_letters], np.frombuffer(byte_values, np.uint8))
        ]

    obfuscations = find_non_letters(_OBFUSCATION_CHARS)
    obfuscations = obfuscations[~np.isin(obfuscations, [*offsets, *(offsets - 1)])]
    n_uppercase, n_symbols, n_exclamations, n_obfuscations = (
        np.diff(np.searchsorted(positions, offsets))
        for positions in (
            np.flatnonzero(data - np.uint8(ord("A")) < 26),
            find_non_letters(ASCII_SYMBOLS.translate(None, WHITE_SPACE)),
            find_non_letters(b"!?"),
            obfuscations[is_letter[obfuscations - 1] & is_letter[obfuscations + 1]],
        )
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    return [
        n_uppercase / n_bytes,
        n_symbols / n_bytes,
        n_exclamations / n_words,
        n_obfuscations / n_words,
    ]
