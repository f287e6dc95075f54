import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs, repeats, window_matching
from tickloom.llm.anchors import find_anchor_runs
from tickloom.llm.arrays import flat_bytes, ranges
from tickloom.llm.suffix_array import suffix_arrays


def reference_repeated_passages(rows, window=50):
    ranked_texts = [
        (float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts):
        for start in range(len(text) - window + 1):
            min_rank_by_window.setdefault(text[start : start + window], rank)
    for row, (rank, text) in zip(rows, ranked_texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if min_rank_by_window[text[start : start + window]] < rank:
                removal_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte
            for byte, removed in zip(text, removal_mask, strict=True)
            if not removed
        )
        yield row[0], len(text), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), sha256(retained_bytes).hexdigest()


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"]), max_size=60
        ).map(b"".join)
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = flat_bytes(pa.array(texts, pa.binary()))
    expected = [
        start + i
        for start, text in zip(offsets, texts, strict=False)
        for _, i in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert suffix_arrays(data, offsets).tolist() == expected


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab" * 9, generate_text(0, 9)])).map("".join)
    ),
    st.sampled_from([16, 23, 50]),
)
def test_equal_windows_have_equal_anchors(texts, window):
    data, offsets = flat_bytes(pa.array(texts, pa.string()))
    runs = find_anchor_runs(data, offsets, window)
    anchor_by_window = {}
    starts = ranges(runs.starts, runs.counts)
    assert (
        starts.tolist()
        == ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)).tolist()
    )
    for start, anchor in zip(
        starts, runs.anchor_hashes.repeat(runs.counts), strict=True
    ):
        assert (
            anchor_by_window.setdefault(data[start : start + window].tobytes(), anchor)
            == anchor
        )


def test_repeat_removal_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    line = "0123456789" * 4 + "abcdefghij"
    texts = [
        f"{generate_text(i, 20)} {passage[rng.randrange(9) :]} {generate_text(-i - 1, 20)}"
        for i in range(150)
    ]
    texts += [
        f"<{line}>",
        f"[{line}]",
        f"({line[1:]})",
        line[:25],
        line[25:],
        line + line,
        "ab" * 40,
        "ab" * 24,
    ]
    texts += ["".join(rng.choices(["a" * 20, "b", "é" * 11], k=25)) for _ in range(60)]
    texts += [
        texts[3],
        texts[3],
        texts[4].replace("ka", "ku", 2),
        generate_text("long", 25_000)[-900:],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, passage),
        (908, generate_text("one id", 70) + "!"),
    ]
    actual = jobs.repeated_passages(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_repeated_passages(rows))


def test_typical_repeated_passage_is_detected_only_by_suffix_arrays(spark, monkeypatch):
    docs_df = create_docs_df(
        spark,
        [
            (
                i,
                f"{generate_text(i, 20)} {generate_text('passage', 200)} {generate_text(-i - 1, 20)}",
            )
            for i in range(9)
        ],
    )
    monkeypatch.setattr(
        window_matching, "suffix_arrays", lambda data, offsets: offsets[:1]
    )
    assert not any(row.removed for row in repeats.remove_repeats(docs_df).collect())


def test_repeat_removal_preserves_valid_utf8_and_other_columns(spark):
    shared_passage = "0123456789" * 6
    rows = [
        (1, shared_passage + "é one"),
        (2, "two " + shared_passage + "è too"),
        (3, f" {shared_passage}\n"),
        (4, None),
        (5, " "),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "removed", "kept", "id", "key", "spans"
    )
    result_df = repeats.without_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text, row.kept) for row in result_df.collect()) == [
        (1, shared_passage + "é one", "mine"),
        (2, "two  too", "mine"),
        (4, None, "mine"),
        (5, " ", "mine"),
    ]


def test_handles_empty_table_and_rejects_window_below_minimum(spark):
    assert (
        repeats.remove_repeats(
            with_conflicting_columns(create_docs_df(spark, []), "kept")
        )
        .select("kept")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="at least"):
        repeats.remove_repeats(create_docs_df(spark, []), window=8)
