"""Test tokenizer alignment against a reference that encodes full texts with both libraries and links tokens by byte."""

import struct
from base64 import b64decode
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.awkward import sample_dir
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import alignment, jobs, vocabularies
from tickloom.llm.diagonals import A_ENDS, B_ENDS, BOTH_END, compute_link_steps

TOKENIZER_FILES = jobs.BYTE_TOKENIZER, jobs.PIECE_MODEL
EDGE_CASE_TEXTS = [
    "It's  the 1990s, isn't it?\n\n\tYes:   <|endoftext|> <s> </s> <unk> <0x41>  ",
    " leading space",
    "naïve 😀 漢字 ﬁ İ \x00 \x1c\x85\xa0   end\r\n",
    "the piece ▁ itself",
    "=" * 700 + " " * 90 + "9" * 50,
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((20 + i, generate_text(i, 150)) for i in range(8)),
    *EDGE_CASE_ROWS,
]


@cache
def libraries():
    bpe_tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    bpe_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split,
        Path(jobs.tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    sp_tokenizer = SentencePieceProcessor(
        model_file=jobs.tokenizer_file(jobs.PIECE_MODEL)
    )
    return (
        bpe_tokenizer,
        {int(token_id): b64decode(token_b64) for token_b64, token_id in ranks},
        sp_tokenizer,
    )


@cache
def our_tokenizers():
    return [
        vocabularies.make_tokenizer_loader(jobs.tokenizer_file(name))()
        for name in TOKENIZER_FILES
    ]


def reference_alignment(text):
    """Return the ids from both tokenizers, the linked id pairs and the serialized alignment groups."""
    bpe_tokenizer, bpe_vocab, sp_tokenizer = libraries()

    def piece_to_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    ids = bpe_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, sp_tokenizer.encode(text or "")
    tokens = [bpe_vocab[token_id] for token_id in ids[0]], [
        piece_to_bytes(token_id) for token_id in ids[1]
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in tokens):
        return [], [], [], ""
    byte_to_token = (
        [i for i, token in enumerate(side) for _ in token] for side in tokens
    )
    links = [(ids[0][a], ids[1][b]) for a, b in sorted(set(zip(*byte_to_token)))]
    end_offsets = [list(accumulate(map(len, side))) for side in tokens]
    shared_ends = set(end_offsets[0]) & set(end_offsets[1])
    serialized_sides = (
        "".join(f"{n}{' ' if end in shared_ends else ','}" for n, end in zip(*side))
        for side in zip(ids, end_offsets)
    )
    return *ids, links, ";".join(map("|".join, zip(*map(str.split, serialized_sides))))


def reference_report(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text, *_ in rows]
    counts = Counter(link for *_, links, _ in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, a_ids, b_ids, links, groups in aligned:
        support = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = groups and sha256(groups.encode()).hexdigest()
        yield doc_id, len(a_ids), len(b_ids), groups.count("|"), len(
            links
        ), *support, digest


def align_docs(docs):
    return alignment.align(docs, *map(jobs.tokenizer_file, TOKENIZER_FILES))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(1, 3), min_size=1, max_size=3), st.integers(1, 40)
        )
    ),
    st.integers(1, 99),
)
def test_link_steps_match_merge_of_end_offsets(runs, lane_tokens):
    steps = np.array(
        [step for pattern, n_repeats in runs for step in pattern * n_repeats]
        + [BOTH_END],
        np.uint8,
    )
    a_ends, b_ends = (3 * np.flatnonzero(steps & side) + 1 for side in (A_ENDS, B_ENDS))
    assert compute_link_steps(a_ends, b_ends, lane_tokens).tolist() == steps.tolist()


def test_one_to_one_run_uses_logarithmic_probe_count():
    probe_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            probe_sizes.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    end_offsets = np.arange(1, 100_001)
    assert (
        compute_link_steps(end_offsets.view(SpyArray), end_offsets, len(end_offsets))
        == BOTH_END
    ).all()
    assert probe_sizes == [2**power for power in range(1, 17)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab th'se.,-=1\n\t\r é×ß😀▁\xa0\x85<|>") | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_ids_and_groups_match_full_text_reference(texts):
    actual = alignment.align_texts(pa.array(texts), *our_tokenizers())["alignment"]
    serialized_groups = alignment.Alignments.unpack(actual).notation().to_pylist()
    for text, packed, groups in zip(
        texts, actual.to_pylist(), serialized_groups, strict=True
    ):
        a_ids, b_ids, _, expected = reference_alignment(text)
        assert [packed["a_ids"], packed["b_ids"]] == [
            struct.pack(f"<{len(ids)}i", *ids) for ids in (a_ids, b_ids)
        ]
        assert groups == expected


@pytest.mark.parametrize(
    "rows", [ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "no tokens", "empty"]
)
def test_job_matches_reference(spark, tmp_path, rows):
    assert_rows_equal(
        jobs.tokenizer_alignment(
            spark, write_documents(spark, tmp_path, rows)
        ).toArrow(),
        reference_report(rows),
    )


def test_job_matches_reference_on_sample_data(spark):
    rows = to_tuples(
        pq.read_table(f"{sample_dir()}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_rows_equal(
        jobs.tokenizer_alignment(spark, sample_dir()).toArrow(), reference_report(rows)
    )


def test_join_fallback_matches_broadcast_pair_counts(spark, monkeypatch):
    docs = with_conflicting_columns(
        create_docs_df(spark, ROWS),
        "alignment",
        "n_best",
        "groups",
        "key",
        "pair",
        "count",
    )
    aligned = align_docs(docs).cache()
    counts = alignment.count_token_pairs(aligned).cache()
    broadcast_df, joined_df = (
        alignment.with_support(aligned, counts, broadcast_limit)
        for broadcast_limit in (10**6, 0)
    )
    assert broadcast_df.columns == joined_df.columns
    assert sort_rows(broadcast_df.collect()) == sort_rows(joined_df.collect())
    assert {(row.key, row["a.`b"]) for row in joined_df.collect()} == {("mine", "mine")}

    monkeypatch.setattr(alignment, "_PAIRS_PER_FLUSH", 10)
    monkeypatch.setattr(alignment, "_CHUNK_BYTES", 100)
    assert sort_rows(alignment.count_token_pairs(aligned).collect()) == sort_rows(
        counts.collect()
    )


def test_unseen_token_pairs_have_zero_support(spark):
    counts = alignment.count_token_pairs(
        align_docs(create_docs_df(spark, [(1, "the the cat")]))
    )
    (row,) = alignment.with_support(
        align_docs(create_docs_df(spark, [(2, "the dog")])), counts
    ).collect()
    assert (row.n_links, row.n_best, row.count_sum) == (2, 1, 2)
