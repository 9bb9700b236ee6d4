import random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crankline.llm import bpe, queries
from tests.llm import corpus

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def reference_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, tokens):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert bpe.merge_piece(piece.encode(), ranks) == reference_bpe_encode(
        piece.encode(), ranks
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    alphabet = [
        *"ab 1'\n\t.é世😀\x1c\x85\xa0\u2003\u180e²\u088f\U000323b0",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(100)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *random_texts,
        random_texts[0],
        corpus.generate_text(1, 100_000),
        " ".join(map(chr, range(0x800))),
    ]
    encoded_df = bpe.encode(
        corpus.add_colliding_columns(corpus.create_documents_df(spark, texts)),
        vocabulary,
    )
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    corpus.assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("lead", "a1!")
def test_pretokenization_matches_tiktoken_for_every_character(lead):
    # This vocabulary merges `lead` with any following byte, so a merged token means there was no split after it.
    ranks = BYTE_RANKS | {
        lead.encode() + byte: 256 + rank for byte, rank in BYTE_RANKS.items()
    }
    probe_encoding = tiktoken.Encoding(
        "probe", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    splitter = regex.compile(bpe.SPLIT_PATTERN)
    all_chars = "".join(map(chr, range(0x110000)))
    texts = [
        lead + character
        for character in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    ]
    unsplit_texts = {
        text for text in texts if len(bpe.split_pieces(text, splitter)) == 1
    }
    assert not unsplit_texts ^ {
        text for text in texts if probe_encoding.encode_ordinary(text)[0] > 255
    }


def test_full_piece_cache_does_not_change_token_ids(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 3)
    text = corpus.generate_text(2, 300)
    assert bpe.encode(
        corpus.create_documents_df(spark, [text]), vocabulary
    ).first().token_ids == library.encode_ordinary(text)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        bytes(
            bpe.encode(docs_df, bpe.Vocabulary(BYTE_RANKS)).first().token_ids
        ).decode()
        == "a\ufffd"
    )


def test_null_arrays_decode_to_empty_bytes_and_unknown_ids_to_null(spark):
    ids_df = corpus.create_df(
        spark,
        [([104, 105],), (None,), ([],), ([104, 999],), ([None],), ([0xC3],)],
        "ids array<int>",
    )
    decoded_df = bpe.decode(ids_df, bpe.Vocabulary(BYTE_RANKS), "ids", output="ids")
    assert [row.ids for row in decoded_df.collect()] == [
        b"hi",
        b"",
        b"",
        None,
        None,
        b"\xc3",
    ]


def test_empty_input_returns_no_rows_without_shuffle(spark, vocabulary):
    decoded_df = bpe.decode(
        bpe.encode(corpus.create_documents_df(spark, []), vocabulary), vocabulary
    )
    assert decoded_df.collect() == [] and "Exchange" not in corpus.get_executed_plan(
        decoded_df
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
