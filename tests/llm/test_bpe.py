"""Tests that byte-level BPE matches tiktoken for batch encoding, appends and edits."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tacitrec.llm.bpe import PrefixTable, Tokenizer, Vocabulary, read_ranks
from tacitrec.llm.pieces import SPLIT_PATTERN, UNICODE_VERSION, PreTokenizer
from tacitrec.llm.queries import RANK_FILE
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import make_documents, prose

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
PIECE_STRATEGY = st.text("aaeinst =.é世", max_size=60).map(str.encode)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary.of(ranks)


@pytest.fixture(scope="module")
def unsplit(ranks):
    return make_tiktoken_encoding(ranks, r"[\s\S]+")


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, vocabulary):
    rng = random.Random(0)
    alphabet = "abst  \n\t'09.=é世界😀\x00\x1c\x85\xa0́٣"
    texts = [
        None,
        "",
        " ",
        "it's  <|endoftext|>\r\n\n x ",
        "a" * 20_001,
        "=" * 97,
        "世界" * 300,
        prose(0, 50_000),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)
    ] * 2
    tokenizer = Tokenizer(spark, vocabulary)
    reference = make_tiktoken_encoding(ranks)
    encoded = make_documents(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    actual = collect_sorted_rows(encoded.withColumn("decoded", tokenizer.decode("ids")))
    assert actual == [
        (n, reference.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(spark, kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    [pieces] = (
        PreTokenizer.of(spark, kind, UNICODE_VERSION)
        .split(pa.array([all_chars]))
        .to_pylist()
    )
    assert set("".join(pieces)) == set(
        bytes(
            make_tiktoken_encoding(BYTE_RANKS, kind).encode_ordinary(all_chars)
        ).decode()
    )


def test_letters_from_newer_unicode_versions_match_tiktoken(spark, ranks, vocabulary):
    texts = ["\U000323b0's", "it\u088f'll do", "plain's"]
    encoded = make_documents(spark, enumerate(texts)).select(
        "doc_id", Tokenizer(spark, vocabulary).encode("text")
    )
    assert [ids for _, ids in collect_sorted_rows(encoded)] == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_null_or_empty_input_produces_no_tokens(spark, texts):
    encoded = make_documents(spark, enumerate(texts)).select(
        Tokenizer(spark, Vocabulary.of(BYTE_RANKS)).encode("text")
    )
    assert collect_sorted_rows(encoded) == [([],)] * len(texts)


def test_token_unreachable_by_merges_only_matches_whole_piece(spark):
    ranks = BYTE_RANKS | {b"ab": 256, b"xyz": 257}
    tokenizer = Tokenizer(spark, Vocabulary.of(ranks))
    encoded = make_documents(spark, [(0, "xyz"), (1, "abxyz")]).select(
        "doc_id", tokenizer.encode("text")
    )
    assert [ids for _, ids in collect_sorted_rows(encoded)] == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(["xyz", "abxyz"])


def test_unknown_ids_decode_to_null(spark):
    encoded = table(
        spark,
        enumerate([[104, 105], [], None, [104, None], [256], [-1]]),
        "id int, ids array<int>",
    )
    decoded = encoded.select(
        "id", Tokenizer(spark, Vocabulary.of(BYTE_RANKS)).decode("ids")
    )
    assert [value for _, value in collect_sorted_rows(decoded)] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]


@settings(deadline=None)
@given(
    first=PIECE_STRATEGY,
    middle=PIECE_STRATEGY,
    last=PIECE_STRATEGY,
    replacement=PIECE_STRATEGY,
)
def test_appends_and_edits_match_full_reencoding(
    vocabulary, unsplit, first, middle, last, replacement
):
    prefixes = PrefixTable(vocabulary, first)
    prefixes.append(middle + last)
    assert prefixes.ids() == unsplit.encode_ordinary((first + middle + last).decode())
    prefixes.replace(len(first), len(first + middle), replacement)
    assert prefixes.ids() == unsplit.encode_ordinary(
        (first + replacement + last).decode()
    )


def test_edit_recomputes_only_nearby_positions(vocabulary, unsplit):
    text = prose(1, 2000).replace(" ", "")
    prefixes = PrefixTable(vocabulary, text.encode())
    assert prefixes.replace(5000, 5003, b"xylophone") < 100
    assert prefixes.ids() == unsplit.encode_ordinary(
        f"{text[:5000]}xylophone{text[5003:]}"
    )


def test_column_edits_and_appends_match_full_reencoding(spark, ranks, vocabulary):
    rng = random.Random(0)

    def make_random_text(max_length):
        return "".join(
            rng.choices("aelrst   \n\t''09.é世😀\x1c\xa0", k=rng.randint(0, max_length))
        )

    edits = [
        (
            n,
            make_random_text(40),
            rng.randint(0, 30),
            rng.randint(0, 6),
            make_random_text(5),
        )
        for n in range(3000)
    ]
    edits.append((3000, prose(0, 50_000), 100_001, 7, "xylophone"))
    tokenizer = Tokenizer(spark, vocabulary)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    encoded = table(
        spark, edits, "id int, text string, start int, length int, new string"
    )
    encoded = encoded.withColumn("ids", tokenizer.encode("text"))
    updated = encoded.select(
        "id",
        tokenizer.edit("ids", "start", "length", "new"),
        tokenizer.append("ids", "new"),
    )
    assert collect_sorted_rows(updated.toDF("id", "edited", "extended")) == [
        (
            n,
            encode(text[:start] + new_text + text[start + length :]),
            encode(text + new_text),
        )
        for n, text, start, length, new_text in edits
    ]


def test_edit_clamps_ranges_nulls_invalid_input_and_preserves_distant_tokens(spark):
    cases = [
        ([97, 98, 32, 120, 32, 97], 6, 0, "b", [97, 98, 32, 120, 32, 256]),
        ([97, 120, 98], 1, 1, None, [256]),
        ([120, 98], -3, 4, "a", [256]),
        ([97], 1, -1, "b", [256]),
        ([], 5, 5, "", []),
        ([97], None, 0, "b", None),
        ([97], 0, None, "b", None),
        *((ids, 0, 0, "a", None) for ids in (None, [None], [999], [255])),
    ]
    schema = (
        "id int, ids array<int>, start int, length int, new string, expected array<int>"
    )
    edits = table(spark, [(n, *case) for n, case in enumerate(cases)], schema)
    edited = (
        Tokenizer(spark, Vocabulary.of(BYTE_RANKS | {b"ab": 256}))
        .edit("ids", "start", "length", "new")
        .alias("found")
    )
    assert collect_sorted_rows(edits.select("id", edited)) == collect_sorted_rows(
        edits, "id", "expected"
    )
    assert edits.filter(col("id") < 0).select(edited).collect() == []


@pytest.mark.parametrize("faulty", [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}])
def test_vocabulary_rejects_missing_bytes_and_out_of_order_ranks(faulty):
    with pytest.raises(ValueError):
        Vocabulary.of(faulty)
