"""Round-trip tests for tokenization, Simple-8b encoding and shard files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tenorline.llm import queries, simple8b, token_files
from tenorline.llm.simple8b import BLOCK_IDS
from tenorline.llm.tokens import Encoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
    read_sample_texts,
    make_dirty_documents,
)

TOKENIZER = "word_bpe_49k.json"
SPACES = " \n\t\r\x1c\x85\xa0\u2003\u2028\u3000"
FRAGMENTS = [*SPACES, *"\u0301\uffff'.~1éΣ利", "'s", "the"]
FRAGMENTS += ["<|startoftext|>", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>"]
FRAGMENTS += [" a", " Ab", *",?!ßİıŉſЙйÅ", "e. "]


@pytest.fixture(
    scope="module", params=[False, True], ids=["special ids", "special as text"]
)
def special_as_text(request):
    return request.param


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", TOKENIZER, "with a prefix space"]
)
def both_encoders(request, special_as_text):
    if request.param.endswith(".json"):
        tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    else:
        tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    if special_as_text:
        tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(
        tokenizer.to_str(), special_as_text, max_remembered_bytes=2000
    )


@pytest.mark.parametrize(
    "name, text, expected",
    [
        ("byte_bpe_50k.json", "a <|endoftext|> b", [64, 220, 50256, 275, 1]),
        (TOKENIZER, "a <|startoftext|> b<|endoftext|>", [320, 49406, 321, 49407, 1]),
    ],
)
def test_encodes_special_tokens_without_disabling_word_cache(name, text, expected):
    encoder = Encoder(Tokenizer.from_file(tokenizer_file(name)).to_str())
    assert encoder.encode(pa.array([text]), end_id=1)[0].tolist() == expected
    assert encoder._by_word


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_encoding_matches_full_text_tokenization(both_encoders, texts):
    tokenizer, encoder = both_encoders
    ids, offsets = encoder.encode(pa.array(texts), end_id=1)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=8))
@example([(0, BLOCK_IDS), (64, 3)])
def test_simple8b_round_trips_full_stream_and_individual_blocks(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    ids = np.concatenate([np.empty(0, np.uint64), *parts])
    words, offsets = simple8b.encode(ids)
    assert list(simple8b.decode(words)) == list(ids)
    blocks = [
        list(simple8b.decode(words[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert blocks == [
        list(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)
    ]


def test_simple8b_packs_max_ids_per_word():
    ids = [0] * 120 + [1] * 60 + [4095] * 5 + [4096] * 4 + [2**60 - 1, 2**64 - 1]
    words, _ = simple8b.encode(np.array(ids, np.uint64))
    assert list(words >> 60) == [1, 2, 11, 12, 15, 0, 15]


@pytest.mark.usefixtures("many_partitions")
def test_shards_store_documents_in_doc_id_order(spark, target):
    texts = [
        random_text(0, 20_000),
        *EDGE_CASE_TEXTS,
        *(random_text(n, 20 * n) for n in range(30)),
    ]
    texts = {(-7) ** (n % 5) + 3000 * n: text for n, text in enumerate(texts, -9)}
    path = tokenizer_file(TOKENIZER)
    token_files.write_token_files(
        make_dirty_documents(spark, texts), target, path, 1, shard_ids=2000
    )

    expected = sorted(reference_token_ids(TOKENIZER, texts).items())
    stream = [token for _, ids in expected for token in ids]
    files = sorted(Path(target, "shards").iterdir())
    shards = [token_files.parse_shard(file.read_bytes()) for file in files]
    assert len(shards) > 7
    assert [
        token for shard in shards for token in simple8b.decode(shard.words)
    ] == stream
    actual = sorted(token_files.read_token_files(spark, target).collect())
    assert [
        (row.doc_id, list(np.frombuffer(row.ids, "<u4"))) for row in actual
    ] == expected
    assert [
        (row.doc_id, stream[row.start :][: row.n_tokens]) for row in actual
    ] == expected

    with pytest.raises(ValueError):
        token_files.parse_shard(files[0].read_bytes()[:-8])
    with pytest.raises(FileExistsError):
        token_files.write_token_files(make_documents(spark, {}), target, path, 1)


def test_empty_input_round_trips(spark, target):
    token_files.write_token_files(
        make_documents(spark, {}), target, tokenizer_file(TOKENIZER), 1
    )
    assert token_files.read_token_files(spark, target).collect() == []


def test_query_matches_reference_tokenization(spark, sample):
    expected, start = [], 0
    for doc_id, ids in sorted(
        reference_token_ids(TOKENIZER, read_sample_texts(sample)).items()
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.token_file_contents(spark, sample).collect()) == expected
