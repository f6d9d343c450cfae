import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.bpe import SPLIT_PATTERN, Codec, decode_token_ids
from tests.llm.corpora import random_text
from tests.support import assert_same_rows, collect_rows

ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


def build_tiktoken_encoding(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return Codec.from_file(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(codec):
    return build_tiktoken_encoding(codec)


def test_query_matches_tiktoken(spark, corpus_dir, documents, library):
    def compute_digests(doc_id, text, *_):
        ids = library.encode_ordinary(text or "")
        ids_digest, text_digest = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        return dict(
            doc_id=doc_id,
            n_tokens=len(ids),
            ids_sha256=ids_digest,
            decoded_sha256=text_digest,
        )

    assert_same_rows(
        queries.token_digests(spark, corpus_dir),
        [compute_digests(*row) for row in documents],
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text(st.sampled_from("ab'sll 1²\n\t\x1c\x85\xa0.") | ASSIGNED_CHARACTERS)
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(10))
def test_join_is_associative_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    merged = {bytes(rng.choices(b"ab", k=rng.randint(2, 6))): None for _ in range(80)}
    tokens = [*(bytes([byte]) for byte in range(256)), *merged]
    codec = Codec({token: rank for rank, token in enumerate(tokens, 55_200)})
    reference = build_tiktoken_encoding(codec)
    for _ in range(50):
        parts = [
            "".join(rng.choices("aaab", k=rng.randint(min_length, 40)))
            for min_length in (0, 7, 0)
        ]
        a, b, c = (codec.reduce(part.encode()) for part in parts)
        expected = codec.reduce("".join(parts).encode())
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == expected
        )
        assert codec.encode(["".join(parts).encode()]).to_pylist() == [
            reference.encode_ordinary("".join(parts))
        ]


@pytest.mark.parametrize(
    "piece",
    ["a" * 30_001, "-" * 20_011, "ab" * 9_999, random_text(0, 9_000).replace(" ", "")],
    ids=len,
)
def test_cascading_merges_in_long_pieces_match_tiktoken(codec, library, piece):
    assert codec.encode([piece.encode()]).to_pylist() == [
        library.encode_ordinary(piece)
    ]


def test_invalid_utf8_round_trips(codec):
    # Synthetic, deliberately invalid UTF-8.
    invalid_utf8 = [b"caf\xc3 \xff\xfe", bytes(range(256))]
    assert codec.decode(codec.encode(invalid_utf8)).to_pylist() == invalid_utf8


def test_decodes_valid_ids_and_returns_null_for_unknown_ids(spark, codec, library):
    text = random_text(1, 5000)
    id_lists = [library.encode_ordinary(text), [], None, [1, None], [-1], [1, 60_000]]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    rows = collect_rows(ids_df.select(decode_token_ids("ids", codec).alias("bytes")))
    assert [row["bytes"] for row in rows] == [text.encode(), b""] + [None] * 4
