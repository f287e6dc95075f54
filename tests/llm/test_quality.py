import re
from collections import Counter

from tests.llm.corpus import (
    LOW_QUALITY_TEXTS,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs, quality


def reference_quality_metrics(doc_id, text, *_):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (50, "a a a a"),
        (51, "a b\r\na b\n \n \na b"),
        *EDGE_CASE_ROWS,
    ]
    actual = jobs.quality_verdicts(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_sets_its_fail_bit_and_clean_text_sets_none(spark):
    ledger_df = quality.ledger(
        create_docs_df(
            spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(0, 400)])
        )
    )
    *low_quality_bits, clean_bits = (
        row.fail_bits
        for row in ledger_df.select("doc_id", "fail_bits").orderBy("doc_id").collect()
    )
    assert [
        rule
        for rule, bits in zip(LOW_QUALITY_TEXTS, low_quality_bits, strict=True)
        if bits & quality.RULE_BITS[rule]
    ] == list(quality.RULES)
    assert clean_bits == 0


def test_ablations_match_applying_each_modified_policy(spark):
    ledger_df = quality.ledger(
        create_docs_df(spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *EDGE_CASE_ROWS])
    ).select("fail_bits", "n_words")
    rows = ledger_df.collect()
    ablations = quality.compute_ablations(
        ledger_df, [quality.STANDARD_POLICY]
    ).collect()
    assert len(ablations) == len(quality.RULES)
    for ablation in ablations:
        bit, mask = quality.RULE_BITS[ablation.rule], quality.STANDARD_POLICY.mask
        assert ablation.enforced == bool(mask & bit)
        assert ablation.docs_failing == sum(bool(row.fail_bits & bit) for row in rows)
        assert ablation.docs_kept_without == sum(
            not row.fail_bits & mask & ~bit for row in rows
        )
        assert ablation.words_kept_with == sum(
            row.n_words for row in rows if not row.fail_bits & (mask | bit)
        )


def test_filter_preserves_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(1, generate_text(1, 90)), (2, None)]),
        "n_words",
        "fail_bits",
        "kept",
    )
    assert (
        quality.filter_by_policy(docs_df).collect()
        == docs_df.filter("doc_id = 1").collect()
    )
    assert sorted(row.n_words for row in quality.ledger(docs_df).collect()) == [0, 90]


def test_empty_table(spark):
    assert quality.compute_ablations(
        quality.ledger(create_docs_df(spark, []))
    ).isEmpty()
