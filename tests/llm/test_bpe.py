"""Test BPE encoding by tree concatenation, and decoding, against the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from railtide.llm import bpe, tokenizer
from railtide.llm.tokenizer import Codec, broadcast_tokenizer, resolve_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    prose,
)

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        ".",
        ",",
        "'",
        "'s",
        "'re",
        "!",
    ),
    *(
        "a",
        "aaaa",
        " the",
        " Word",
        " ÉTÉ",
        " ß",
        "İ",
        "Σ",
        "×",
        "÷",
        "é",
        "漢",
        "क",
        "🙂",
        "12",
    ),
    *("e\u0301", "\u0301", "\u1112", "\u1161"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "\U000f0000",
        "\x00",
    ),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(spark, path):
    return Codec(**broadcast_tokenizer(spark, path).value)


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return [np.frombuffer(row, "<u4").tolist() for row in packed_ids.to_pylist()]


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_reference(codec, library, texts):
    assert unpack_token_ids(codec.encode_all(pa.array(texts, pa.string()))) == [
        encode_with_reference(library, text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY, st.integers(1, 9))
def test_concatenated_leaf_encodings_match_reference(
    codec, library, text, leaf_symbols
):
    leaves = [
        np.array(codec.merge(leaf), np.int32)
        for leaf in bpe._split_into_leaves(codec.spell(text), leaf_symbols)
    ]
    token_ids = bpe.concatenate_encodings(codec, leaves)
    assert token_ids[token_ids != codec.word_end].tolist() == encode_with_reference(
        library, text
    )


def test_concatenation_reencodes_only_small_windows(codec, monkeypatch):
    symbols = codec.spell(
        prose(random.Random(0), 3000).replace(" ", "").replace(".", "")
    )
    leaves = [
        np.array(codec.merge(leaf)) for leaf in bpe._split_into_leaves(symbols, 1000)
    ]
    merge = codec.merge
    windows = []
    monkeypatch.setattr(
        codec, "merge", lambda window: windows.append(window) or merge(window)
    )
    assert bpe.concatenate_encodings(codec, leaves).tolist() == merge(symbols)
    assert len(windows) >= len(leaves) and sum(map(len, windows)) < len(symbols) / 10


def test_encoding_matches_reference_when_cache_is_full(codec, library, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_PIECES", 20)
    for text in (prose(random.Random(seed), 200) for seed in range(3)):
        assert unpack_token_ids(codec.encode_all(pa.array([text]))) == [
            encode_with_reference(library, text)
        ]


def test_round_trip_matches_reference(spark, path, library):
    unsplit_texts = [
        "a" * 30_001,
        "漢字" * 3000,
        " " * 999,
        "<|endoftext|>" * 50,
        "x" + "̣́" * 200,
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(unsplit_texts),
        (0, unsplit_texts[0]),
        (None, unsplit_texts[1]),
        (1, unsplit_texts[3]),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, rows), path, leaf_symbols=100)
    result = collect_sorted(
        encoded_df.withColumn("decoded", bpe.decode(spark, col("ids"), path))
    )
    expected = sort_rows(
        (doc_id, encode_with_reference(library, text)) for doc_id, text in rows
    )
    assert result == [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    if library.decoder:
        assert sort_rows((row[0], row[2]) for row in result) == sort_rows(
            (doc_id, text or "") for doc_id, text in rows
        )


def test_respects_pre_tokenizer_config_and_rejects_unsupported_models(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    path = tmp_path / "changed.json"
    config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    text = "First, a line.\nThen<|endoftext|>more"
    codec = Codec(**broadcast_tokenizer(spark, str(path)).value)
    assert unpack_token_ids(codec.encode_all(pa.array([text]))) == [
        encode_with_reference(Tokenizer.from_file(str(path)), text)
    ]
    config["model"]["dropout"] = 0.1
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        broadcast_tokenizer(spark, str(path))


def test_handles_empty_input_and_null_token_ids(spark, path):
    assert bpe.encode(make_documents_df(spark, []), path).collect() == []
    assert spark.range(1).select(bpe.decode(spark, lit(None), path)).first()[0] == ""
