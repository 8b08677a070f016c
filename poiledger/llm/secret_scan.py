"""Detect credentials in text using known patterns and tokenizer compression ratio.

A BPE vocabulary encodes words, names and paths in few tokens, but needs a token for every one or two characters
of a random string. This detects keys in formats that no known pattern matches.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.llm.arrays import make_text_udf
from poiledger.llm.spans import merged

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Formats that look random but are not secret.
ALLOWLIST_PATTERNS = (
    # Hexadecimal digests of MD5, SHA-1 and the SHA-2 family.
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    # Digests prefixed with their algorithm, as in web pages and lock files.
    r"(?:md5|sha1|sha256|sha384|sha512)[-:=][a-z0-9+/_-]{22,128}",
    # UUID, ULID and IBAN.
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})",
    r"(?-i:[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26})",
    # ISO 8601 timestamps.
    r"[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}Z?",
    # Base64 payloads of data URIs.
    r"base64,[a-z0-9+/]+",
)
# Pre-tokenization regex that GPT-2 family tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_ALLOWLIST_REGEX = re.compile(
    rf"(?ai)(?<![a-z0-9])(?:{'|'.join(ALLOWLIST_PATTERNS)})(?![a-z0-9])"
)
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


@dataclass(frozen=True)
class TokenEfficiency:
    #: Contents of a tiktoken rank file.
    ranks: bytes
    #: Minimum candidate length; shorter strings cannot be classified reliably.
    min_length: int = 20
    #: Strings with fewer characters per token than this are classified as random.
    max_chars_per_token: float = 1.9
    #: Threshold for strings that resemble words or identifiers, to avoid false positives on rare words.
    max_chars_per_token_in_words: float = 1.6
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, **settings: float | str) -> TokenEfficiency:
        return cls(Path(path).read_bytes(), **settings)


class SecretScanner:
    """Scans batches of texts for secrets. The vocabulary is loaded lazily."""

    def __init__(self, config: TokenEfficiency, whole_matches: bool = False):
        self._test = config
        self._whole_matches = whole_matches
        self._run = f"[A-Za-z0-9+/_-]{{{config.min_length},}}={{0,2}}"
        self._encoding: tiktoken.Encoding | None = None

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        has_candidate = pc.match_substring_regex(
            texts, f"[:=]|AKIA|[0-9a-f]{{24}}|{self._run}"
        ).fill_null(False)
        for row in np.flatnonzero(has_candidate.to_numpy(zero_copy_only=False)):
            text = texts[row].as_py()
            matches = list(self._known(text))
            spans = [
                (kind, *match.span(0 if self._whole_matches else match.lastindex))
                for kind, match in matches
            ]
            spans += self._random(
                text, merged(match.span(match.lastindex) for _, match in matches)
            )
            findings[row] = sorted(
                spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
            )
        return findings

    def _known(self, text: str) -> Iterator[tuple[str, re.Match]]:
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text):
                if len(match[match.lastindex]) >= min_length:
                    yield kind, match

    def _random(
        self, text: str, known_spans: list[tuple[int, int]]
    ) -> Iterator[tuple[str, int, int]]:
        if not any(
            self._is_random(candidate) for candidate in re.findall(self._run, text)
        ):
            return
        masked = _replace(text, known_spans, lambda length: " " * length)
        masked = _ALLOWLIST_REGEX.sub(lambda match: " " * len(match[0]), masked)
        yield from (
            ("random", *match.span())
            for match in re.finditer(self._run, masked)
            if self._is_random(match[0])
        )

    def _is_random(self, candidate: str) -> bool:
        parts = _WORD_OR_NUMBER.findall(candidate)
        if len(set(candidate)) < 8 or all(map(str.isdigit, parts)):
            return False
        if self._encoding is None:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._test.ranks.splitlines())
            }
            self._encoding = tiktoken.Encoding(
                "secrets",
                pat_str=self._test.split_pattern,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        # Exclude separators from the counts, and encode long candidates in chunks to keep the runtime linear.
        chunks = re.findall("[A-Za-z0-9]{1,256}", candidate)
        n_chars = sum(map(len, chunks))
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        is_word_like = n_chars >= 4 * len(parts)
        return n_chars < n_tokens * (
            self._test.max_chars_per_token_in_words
            if is_word_like
            else self._test.max_chars_per_token
        )


def find_secrets(
    documents: DataFrame, config: TokenEfficiency, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, each with a ``kind`` and code point range ``[start, end)``.

    Each of :data:`SECRET_PATTERNS` is matched left to right without overlap, and matches that are too short are
    dropped. In the remaining text, excluding :data:`ALLOWLIST_PATTERNS`, a long run of key characters is reported
    as ``random`` if its characters per token fall below the threshold in ``config``. Secrets are sorted by start
    offset, with ties broken by :data:`SECRET_KINDS` order.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the name, such as ``password``.

    Null and empty texts have no secrets, and texts are never truncated. Rows are processed independently, so null
    ``doc_id`` values and duplicate rows are preserved. Other columns are ignored, and an empty input returns no
    rows.
    """
    scanner = SecretScanner(config, whole_matches)
    scan_udf = make_text_udf(
        lambda texts: pa.array(scanner.scan(texts), _SECRETS_ARROW_TYPE), SECRETS_SCHEMA
    )
    return documents.select("doc_id", scan_udf("text").alias("secrets"))


def redact_secrets(
    documents: DataFrame, config: TokenEfficiency, mask: str = "[secret]"
) -> DataFrame:
    """Replace the secrets that :func:`find_secrets` detects with ``mask``, preserving all other columns."""
    scanner = SecretScanner(config)

    def redact(texts: pa.Array) -> pa.Array:
        redacted = (
            (
                _replace(
                    text.as_py(), merged(span[1:] for span in spans), lambda _: mask
                )
                if spans
                else None
            )
            for text, spans in zip(texts, scanner.scan(texts))
        )
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", F.coalesce(make_text_udf(redact, "string")("text"), "text")
    )


def format_secrets(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _replace(
    text: str, spans: list[tuple[int, int]], make_replacement: Callable[[int], str]
) -> str:
    parts, prev_end = [], 0
    for start, end in spans:
        parts += [text[prev_end:start], make_replacement(end - start)]
        prev_end = end
    return "".join([*parts, text[prev_end:]])
