"""Document quality rules: metrics are computed once, and policies are bitmasks over the failed rules.

Persist the output of ``ledger``; a new policy or an ablation then reads one integer per document and no text.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import flat_bytes, offsets_to_segment_ids, segment_sums
from tickloom.llm.batches import Columns, annotate
from tickloom.llm.words import WHITESPACE, Words, byte_mask, split_words

SYMBOLS = b"#*$%&|<>"
BULLETS = ("- ", "* ", "•", "‣", "◦")
ELLIPSES = ("...", "…")
LINE_METRICS = (
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
METRICS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_repeat_words",
        "n_letter_words",
        "n_upper_words",
    ),
    *("n_broken_chars", *LINE_METRICS),
)

# Failure condition per rule. Append only: a rule's position is its bit in persisted ``fail_bits`` values.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letter_words": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "duplicate_line_text": "100 * dup_line_chars > 50 * word_chars",
    "broken_encoding": "100 * n_broken_chars > 5 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned, immutable set of rules used to reject documents."""

    version: str
    mask: int = 0

    def extended(self, version: str, *rules: str) -> "Policy":
        return Policy(version, self.mask | sum(RULE_BITS[rule] for rule in set(rules)))

    def keeps(self) -> Column:
        return F.col("fail_bits").bitwiseAND(self.mask) == 0


MINIMAL_POLICY = Policy("none").extended("minimal-1", "too_short", "repetitive")
STANDARD_POLICY = MINIMAL_POLICY.extended(
    "standard-1",
    *("symbol_heavy", "odd_word_length", "few_letter_words", "shouting"),
    *("duplicate_line_text", "broken_encoding"),
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", "duplicate_lines", "bullet_list", "teasers", "too_long"
)


def ledger(docs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` of each full text and ``fail_bits``, a bitmask of the rules it fails.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the
    words covered by any repeated word trigram. A null or empty text has 0 for every metric and fails
    only ``too_short``. Rows are evaluated independently, so ids may be null or duplicated. Existing
    columns with the same name as an output column are overwritten.
    """
    metrics_df = annotate(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    failure_bits = (
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "fail_bits", reduce(lambda left, right: left.bitwiseOR(right), failure_bits)
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it to the output of ``ledger``."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(), "policy": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, with all their columns unchanged."""
    return (
        ledger(docs.select(F.struct("*").alias("row"), "text"))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_ablations(
    metrics_df: DataFrame,
    policies: Iterable[Policy] = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Count, per policy and rule, the failing documents and the documents and words kept with and without it.

    The output of ``ledger`` is first aggregated to one row per ``fail_bits`` value. Empty input returns no rows.
    """
    failure_counts = metrics_df.groupBy("fail_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        F.struct(*map(F.lit, (policy.version, rule, policy.mask, bit))).cast(
            "struct<policy: string, rule: string, mask: long, bit: long>"
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    masks = {"with": "mask | bit", "without": "mask & ~bit"}
    return (
        failure_counts.select("*", F.inline(F.array(*policy_rule_pairs)))
        .groupBy("policy", "rule", F.expr("mask & bit != 0").alias("enforced"))
        .agg(
            F.expr("sum(if(fail_bits & bit != 0, docs, 0))").alias("docs_failing"),
            *(
                F.expr(f"sum(if(fail_bits & ({mask}) = 0, {unit}, 0))").alias(
                    f"{unit}_kept_{case}"
                )
                for unit in ("docs", "words")
                for case, mask in masks.items()
            ),
        )
    )


def _compute_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    data, offsets = flat_bytes(texts)
    line_metrics = np.array(
        [_compute_line_metrics(text) for text in texts.to_pylist()], np.int64
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, SYMBOLS)), offsets)
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_broken_chars": pc.count_substring(texts, "\ufffd"),
        **dict(zip(LINE_METRICS, line_metrics.T, strict=True)),
    }


def _compute_line_metrics(text: str) -> tuple[int, ...]:
    whitespace = WHITESPACE.decode()
    lines = [line for line in text.split("\n") if line.strip(whitespace)]
    unique_lines = set(lines)
    return (
        len(lines),
        len(lines) - len(unique_lines),
        sum(map(len, lines)) - sum(map(len, unique_lines)),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
        sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Trigrams are dictionary-encoded, not hashed, so ids are exact: first bigrams, then (bigram, third word, text).
    """
    word_ids = words.ids.astype(np.int64)
    text_ids = offsets_to_segment_ids(words.offsets)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = _dictionary_encode(
        word_ids[starts] * vocab_size + word_ids[starts + 1]
    )
    trigram_ids = _dictionary_encode(
        (bigram_ids * vocab_size + word_ids[starts + 2]) * len(words.counts)
        + text_ids[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.offsets)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
