"""Tests for token shards, compared with the tokenizer library's output on unsplit texts."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from poiledger.llm import queries, tokenizing
from poiledger.llm.token_shards import (
    ShardLayout,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from poiledger.llm.tokenizing import Encoder, TokenizerSpec, resolve_vocabulary_path
from tests.llm.support import (
    ODD_TEXTS,
    create_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support.frames import (
    assert_rows_equal,
    physical_plan,
    collect_dicts,
    collect_tuples,
)

TEXT_FRAGMENTS = [
    "a",
    "Z",
    "7",
    "é",
    "à",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "<|endoftext|>",
    "<|",
    "\0",
    "\x1c",
]
TEXT_FRAGMENTS += [
    "\x85",
    "\xa0",
    "\u1680",
    "\u180e",
    "\u2003",
    "\u2028",
    "\u202f",
    "\u205f",
    "\u3000",
    "\ufeff",
    "🥨",
]


@pytest.fixture(scope="module")
def spec():
    return TokenizerSpec.from_file(
        resolve_vocabulary_path(queries.TOKENIZER_FILE), end_id=0
    )


@pytest.fixture(scope="module")
def encode(spec):
    tokenizer = Tokenizer.from_str(spec.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder(spec):
    return Encoder(spec.load(), spec.end_id)


@settings(max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_text_splitting_preserves_token_ids(encoder, encode, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


def test_cache_eviction_preserves_token_ids(spec, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "KNOWN_PIECES_BYTES", 500)
    encoder = Encoder(spec.load(), spec.end_id)
    texts = [random_text(seed % 3, 40) for seed in range(8)]
    assert [encoder.encode(pa.array([text]))[0].as_py() for text in texts] == list(
        map(encode, texts)
    )


def test_other_tokenizer_types_encode_unsplit_texts():
    spec = TokenizerSpec.from_file(
        resolve_vocabulary_path("word_bpe_49k.json"),
        end_id=9,
        special_tokens_as_text=True,
    )
    tokenizer = Tokenizer.from_str(spec.definition)
    texts = [*ODD_TEXTS, "It's  HERE.\n<|endoftext|>"]
    tokenizer.encode_special_tokens = True
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for text in texts
    ]
    encoder = Encoder(spec.load(), spec.end_id, spec.special_tokens_as_text)
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_report_matches_reference_tokenizer_on_sample(
    spark, sample_dir, sample_texts, encode
):
    expected, offset = [], 0
    for doc_id, token_ids in (
        (doc_id, encode(text)) for doc_id, text in sorted(sample_texts.items())
    ):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert_rows_equal(queries.token_export(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_in_order(spark, spec, encode, tmp_path):
    rows = [
        *enumerate(ODD_TEXTS),
        (-5, random_text(1, 150_000)),
        (None, "no id"),
        *[(50, "again")] * 3,
    ]
    input_df = with_clashing_columns(create_documents_df(spark, rows))
    write_token_shards(
        input_df, f"{tmp_path}/out", spec, metadata=["source", "ids", "a.b"]
    )

    actual = collect_dicts(read_token_shards(spark, f"{tmp_path}/out").orderBy("start"))
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]
    assert [row["start"] for row in actual] == np.cumsum(
        [0, *(row["n_tokens"] for row in actual[:-1])]
    ).tolist()
    assert actual[0]["metadata"] == {"source": None, "ids": "mine", "a.b": "mine"}


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_pushdown_and_range_reads(
    spark, spec, encode, tmp_path, encoding, stored_as
):
    texts = [random_text(seed, 200) for seed in range(400)]
    path = f"{tmp_path}/out"
    layout = ShardLayout(
        encoding, row_group_bytes=32_768, page_bytes=8_192, page_rows=8
    )
    write_token_shards(create_documents_df(spark, texts), path, spec, layout=layout)

    footers = [
        pq.read_metadata(file) for file in sorted(tmp_path.glob("out/tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    for key_column, ids_column in (
        (group.column(0), group.column(group.num_columns - 1)) for group in row_groups
    ):
        assert (
            stored_as in ids_column.encodings
            and ids_column.has_offset_index
            and key_column.has_column_index
        )
    key_bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert key_bounds == sorted(key_bounds)

    token_counts_df = (
        read_token_shards(spark, path).where("doc_id = 7").select("n_tokens")
    )
    assert collect_tuples(token_counts_df) == [(len(encode(texts[7])),)]
    assert "EqualTo(doc_id,7)" in physical_plan(
        token_counts_df
    ) and "ids" not in physical_plan(token_counts_df)
    token_stream = [token for text in texts for token in encode(text)]
    for start, end in ((1_000, 90_000), (len(token_stream), len(token_stream) + 9)):
        rows = collect_dicts(read_token_range(spark, path, start, end).orderBy("start"))
        assert [token for row in rows for token in row["ids"]] == token_stream[
            start:end
        ]


def test_empty_table_exports_empty_dataset(spark, empty_corpus):
    assert_rows_equal(queries.token_export(spark, empty_corpus), [])
