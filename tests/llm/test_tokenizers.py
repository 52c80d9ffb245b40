"""Test that encoding and token counting exactly match the reference tokenizer libraries."""

import hashlib
import json
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from crewbrief.llm import bpe, queries
from crewbrief.llm.pieces import SPLIT_PATTERN, get_tokenizer_path
from crewbrief.llm.token_counts import TokenCounter

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            "a",
            "aa",
            "e",
            "th",
            " ",
            "  ",
            "\n",
            "'s",
            "'",
            "0",
            "00",
            "-",
            "=",
            "é",
            "<|endoftext|>",
        ]
    )
    | st.characters(exclude_categories=["Cs"]),
    max_size=40,
).map("".join)
UNICODE_SWEEP_TEXT = "".join(
    f"{chr(code_point)}'s"
    for code_point in range(0x40000)
    if not 0xD800 <= code_point < 0xE000
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path(queries.RANK_FILE))


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders(ranks):
    encoder = bpe.Encoder(ranks)
    return (
        lambda text: encoder.encode_all(pa.array([text]))[0].as_py()
    ), make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.COUNTING_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_tokens_and_counts_match_reference_libraries(
    encoders, counter, library_count, text
):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)
    assert counter.count(text) == library_count(text)


def test_unicode_character_classes_match_tiktoken(encoders):
    encode, reference_encode = encoders
    assert encode(UNICODE_SWEEP_TEXT) == reference_encode(UNICODE_SWEEP_TEXT)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    rng.shuffle(multibyte_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    assert bpe.Encoder(ranks).encode_all(
        pa.array(texts)
    ).to_pylist() == make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


def test_invalid_utf8_becomes_replacement_character(spark, ranks):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, ranks), ranks).first().decoded
        == "a�b".encode()
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    token_id_lists = [[ranks[b"a"]], [], None, [None], [-1], [len(ranks)]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "token_ids array<int>"
        ),
        ranks,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_token_counter_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "lowercasing.json"
    spec = {
        "model": {"type": "BPE"},
        "pre_tokenizer": {"type": "ByteLevel"},
        "normalizer": {"type": "Lowercase"},
    }
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.from_file(path)
