"""Tests for reading whole files from a directory."""

import bz2
import gzip
import hashlib

import pytest

from poiledger.reports.feed import file_manifest
from tests.support.files import save_files
from tests.support.frames import assert_rows_equal

PATHS = [
    "top.osc",
    "a/1.osc",
    "a/s/2.osc",
    "a/s/3.osc.tmp",
    "a/s/4.OSC",
    "a/s/deep/5.osc",
    "b ü+%20[1]/s/6.osc",
]
# Spark's built-in readers would skip the first three as hidden paths and fail on the last.
SPECIAL_CHAR_PATHS = [
    "a/s/_7.osc",
    "_incoming/s/8.osc",
    "a/.partial/9.osc",
    "a/s/2024-09-05T10:00.osc",
]


def test_manifest_maps_duplicates_to_first_path(spark, tmp_path):
    files = {
        "b": "süß\r\n",
        "a.gz": gzip.compress("süß\r\n".encode()),
        "c": "süß\n",
        "empty": "",
    }
    crlf_hash, lf_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in ("süß\r\n", "süß\n")
    )
    expected = [
        ("a", 7, crlf_hash, "a", False),
        ("b", 7, crlf_hash, "a", False),
        ("c", 6, lf_hash, "c", False),
    ]
    assert_rows_equal(file_manifest(spark, save_files(tmp_path, files)), expected)


def test_manifest_keeps_paths_distinct_and_flags_corrupt_archives(spark, tmp_path):
    # The last file is intentionally corrupt.
    files = {
        "a.osc": "one",
        "a.osc.gz": gzip.compress(b"four"),
        "b.osc.gz": b"no archive",
    }
    manifest_df = file_manifest(spark, save_files(tmp_path, files)).select(
        "file_path", "byte_count", "unreadable"
    )
    assert_rows_equal(
        manifest_df,
        [("a.osc", 3, False), ("a.osc.gz", 4, False), ("b.osc", None, True)],
    )
