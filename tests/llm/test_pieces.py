from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs, pieces

TEXTS = st.lists(
    st.text("ae the\n\t▁ﬁ①Ａ́̈¨　​\x00\x01ｶﾞ각😀", max_size=12), min_size=1
)
# Protobuf fields appended to a model file to override its settings: trim whitespace, no dummy prefix, whitespace as suffix.
TRIM = b"\x1a\x02\x20\x01"
NO_DUMMY = b"\x1a\x02\x18\x00"
SUFFIX = b"\x12\x03\xc0\x01\x01"
# Synthetic user-defined symbols that the character map would normalise, and their serialised model pieces.
SYMBOLS = ["<ﬁ>", "<ﬁ>①", "①Ａ", "<e"]
SYMBOL_PIECES = b"".join(
    b"\x0a%c\x0a%c%b\x18\x04" % (len(raw) + 4, len(raw), raw)
    for raw in map(str.encode, SYMBOLS)
)


@cache
def variant(mapped, overrides):
    """Return a PieceModel and a reference SentencePieceProcessor with the given normaliser settings."""
    model_proto = Path(jobs.tokenizer_file(jobs.PIECE_MODEL)).read_bytes()
    nfkc = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    model_proto += nfkc.serialized_model_proto() * mapped + overrides
    return pieces.PieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_matches_library(model, reference_tokenizer, texts):
    for text, row in zip(
        texts, pa.table(model.encode(pa.array(texts))).to_pylist(), strict=True
    ):
        expected = reference_tokenizer.encode_as_offset_mapping(text.encode())
        assert row["ids"] == reference_tokenizer.encode(text)
        assert list(zip(row["starts"], row["ends"], strict=True)) == expected["offsets"]


@pytest.mark.parametrize(
    "overrides",
    [b"", TRIM, NO_DUMMY, SUFFIX],
    ids=["plain", "trim", "no dummy", "suffix"],
)
@pytest.mark.parametrize("mapped", [False, True])
@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_token_ids_and_offsets_match_sentencepiece(mapped, overrides, texts):
    assert_matches_library(*variant(mapped, overrides), texts)


@pytest.mark.parametrize("mapped", [False, True])
@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*SYMBOLS, *"<ﬁ>①Ａe \u0301"]), max_size=8).map(
            "".join
        ),
        min_size=1,
    )
)
def test_user_defined_symbols_are_not_normalised(mapped, texts):
    assert_matches_library(*variant(mapped, SYMBOL_PIECES), texts)


def test_digests_match_sentencepiece_on_edge_case_rows(spark, tmp_path):
    _, reference_tokenizer = variant(False, b"")

    def compute_expected_digests(doc_id, text, _):
        ids = reference_tokenizer.encode(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), reference_tokenizer.decode(ids))
        )
        return doc_id, len(ids), *digests, len((text or "").encode())

    actual = jobs.piece_digests(
        spark, write_documents(spark, tmp_path, EDGE_CASE_ROWS)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        compute_expected_digests(*row) for row in EDGE_CASE_ROWS
    )


def test_handles_conflicting_columns_null_ids_and_empty_table(spark):
    model_path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, "héllo  world")]), "ids", "decoded"
    )
    assert (
        pieces.decode(pieces.encode(docs_df, model_path), model_path).first().decoded
        == "héllo  world"
    )
    assert (
        pieces.decode(spark.sql("SELECT cast(null AS array<int>) ids"), model_path)
        .first()
        .decoded
        == ""
    )
    assert pieces.encode(create_docs_df(spark, []), model_path).isEmpty()
