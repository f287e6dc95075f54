"""Per-stock news topic models: latent Dirichlet allocation (LDA) using batch variational Bayes.

Follows Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation" (2010), algorithm
1. MLlib fits one corpus at a time; this module fits all stocks at once. A corpus that fits in one task
runs all its passes there. A larger one is sharded by article, and each pass is a Spark job that
aggregates the per-shard counts. Both paths produce the same model.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.splits import derive_seed
from tickloom.operators.scaling.joins import lookup, disable_broadcast, union_all
from tickloom.operators.scaling.tasks import as_matrix, repartition_by_keys
from tickloom.session import materialize

NUM_TOPICS = 5
_PRIOR = 1 / NUM_TOPICS
_SHARD_KEYS = ("symbol", "shard")
# Several small shards per task balance the load better than one large shard.
_SHARDS_PER_TASK = 10


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Stop fitting a stock when a pass's relative weight change is below ``tolerance``, or after ``max_passes``."""

    max_passes: int = 20
    steps_per_article: int = 25
    tolerance: float = 0.02


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using the asymptotic series at x + 6 and the recurrence relation."""
    y = x + 6
    series = 1 / (2 * y) + 1 / (12 * y**2) - 1 / (120 * y**4)
    return y * np.exp(-series - sum(1 / (x + k) for k in range(6)))


def _run_passes(
    entries: pa.Table, vocabulary: pa.Table, criteria: ConvergenceCriteria
) -> pa.Table:
    """Run variational Bayes on these articles and return the per-topic weights of each ``vocabulary`` term."""
    entries = entries.sort_by([("article_id", "ascending"), ("term", "ascending")])
    _, starts, lengths = np.unique(
        entries["article_id"].to_numpy(), return_index=True, return_counts=True
    )
    term_idx = pc.index_in(entries["term"], vocabulary["term"]).to_numpy()
    weight = entries["weight"].to_numpy()
    strength = as_matrix(vocabulary, "strength").T
    totals = as_matrix(vocabulary, "totals")[0]
    for _ in range(criteria.max_passes):
        exp_elog_beta = (
            _exp_digamma(_PRIOR + strength) / _exp_digamma(totals)[:, None]
        ).take(term_idx, axis=1)
        gamma = np.ones((NUM_TOPICS, len(starts)))
        for _ in range(criteria.steps_per_article):
            weighted_phi = _exp_digamma(gamma).repeat(lengths, axis=1)
            weighted_phi *= exp_elog_beta
            weighted_phi *= weight / weighted_phi.sum(axis=0)
            gamma = _PRIOR + np.add.reduceat(weighted_phi, starts, axis=1)
        prev_strength = strength
        strength = np.array([np.bincount(term_idx, topic) for topic in weighted_phi])
        totals = (_PRIOR + strength).sum(axis=1)
        if (
            converged := np.abs(strength - prev_strength).sum()
            < criteria.tolerance * strength.sum()
        ):
            break
    strength_array = pa.array(strength.T.tolist(), pa.list_(pa.float64()))
    fitted = vocabulary.select(["symbol", "term"]).append_column(
        "strength", strength_array
    )
    return fitted.append_column(
        "converged", pa.repeat(bool(converged), fitted.num_rows)
    )


def _per_topic_sum(offset: float = 0.0) -> Column:
    return F.array(
        *[F.sum(F.col("strength")[topic] + offset) for topic in range(NUM_TOPICS)]
    )


def _with_totals(strengths: DataFrame) -> DataFrame:
    totals = strengths.groupBy("symbol").agg(
        _per_topic_sum(_PRIOR).alias("totals"), F.count("*").alias("vocabulary_size")
    )
    return lookup(strengths, disable_broadcast(totals), "symbol")


def _update_topics(
    entries: DataFrame, vocabulary: DataFrame, criteria: ConvergenceCriteria
) -> DataFrame:
    """Run the passes on each shard; ``vocabulary`` holds the current model for that shard's terms."""
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
    inputs = entries, vocabulary.toDF(*vocabulary.columns)
    left, right = (
        repartition_by_keys(df, *_SHARD_KEYS).groupBy(*_SHARD_KEYS) for df in inputs
    )
    schema = "symbol string, term string, strength array<double>, converged boolean"
    return left.cogroup(right).applyInArrow(
        lambda rows, terms: _run_passes(rows, terms, criteria), schema
    )


def _init_topics(terms: DataFrame) -> DataFrame:
    initial_weights = [
        0.5 + derive_seed("term", F.lit(topic)) / 2.0**63 for topic in range(NUM_TOPICS)
    ]
    return terms.withColumn("strength", F.array(*initial_weights))


def _fit_in_shards(entries: DataFrame, criteria: ConvergenceCriteria) -> DataFrame:
    entries = materialize(entries)
    keys = ["symbol", "term"]
    terms = materialize(entries.select(*_SHARD_KEYS, "term").distinct())
    strengths = _init_topics(terms.drop("shard").distinct())
    finished = []
    strength = F.col("strength")
    prev_strength = F.col("before")
    l1_change = F.sum(
        sum(
            F.abs(strength[topic] - prev_strength[topic]) for topic in range(NUM_TOPICS)
        )
    )
    converged = l1_change < criteria.tolerance * F.sum(
        sum(strength[topic] for topic in range(NUM_TOPICS))
    )
    for _ in range(criteria.max_passes):
        pending = lookup(
            entries, strengths.select("symbol").distinct(), "symbol", "left_semi"
        )
        counts = _update_topics(
            pending,
            lookup(terms, _with_totals(strengths), keys),
            replace(criteria, max_passes=1),
        )
        updated = counts.groupBy(*keys).agg(_per_topic_sum().alias("strength"))
        updated = materialize(
            updated.join(strengths.select(*keys, strength.alias("before")), keys)
        )
        convergence = materialize(
            updated.groupBy("symbol").agg(converged.alias("converged"))
        )
        flagged = lookup(updated.drop("before"), convergence, "symbol")
        finished.append(flagged.filter("converged"))
        strengths = flagged.filter("NOT converged")
        if convergence.filter("NOT converged").isEmpty():
            break
    return union_all([*finished, strengths])


def fit_topics(
    weights: DataFrame,
    criteria: ConvergenceCriteria = ConvergenceCriteria(),
    entries_per_task: int = 200_000,
) -> DataFrame:
    """Fit LDA on TF-IDF ``weights`` and return the per-topic ``strength`` for each stock and term."""
    weights = materialize(weights.select("symbol", "article_id", "term", "weight"))
    sizes = weights.groupBy("symbol").agg(F.count("*").alias("size"))
    large_corpora = materialize(sizes.filter(F.col("size") > entries_per_task))
    unsharded = lookup(weights, large_corpora, "symbol", "left_anti").withColumn(
        "shard", F.lit(0)
    )
    fitted = _update_topics(
        unsharded,
        _with_totals(_init_topics(unsharded.select(*_SHARD_KEYS, "term").distinct())),
        criteria,
    )
    if not large_corpora.isEmpty():
        shard = F.pmod(
            F.xxhash64("article_id"),
            F.ceil(_SHARDS_PER_TASK * F.col("size") / entries_per_task),
        )
        sharded = lookup(weights, large_corpora, "symbol").select(
            *weights.columns, shard.alias("shard")
        )
        fitted = fitted.unionByName(_fit_in_shards(sharded, criteria))
    fitted = materialize(fitted)
    if (
        unconverged_count := fitted.filter("NOT converged")
        .select("symbol")
        .distinct()
        .count()
    ):
        message = "the topics of %d stocks had not converged after %d passes"
        logging.getLogger(__name__).warning(
            message, unconverged_count, criteria.max_passes
        )
    return fitted


def top_terms(strengths: DataFrame, num_terms: int = 10) -> DataFrame:
    """Return the ``num_terms`` most probable terms per topic, for stocks with at least that many terms."""
    # Truncated to 12 decimal places below so that floating-point summation order cannot break ties.
    probability = (F.col("mass") + _PRIOR) / F.col("totals")[F.col("topic")]
    rank_window = Window.partitionBy("symbol", "topic").orderBy(
        F.desc("probability"), "term"
    )
    return (
        _with_totals(strengths)
        .filter(F.col("vocabulary_size") >= num_terms)
        .select("*", F.posexplode("strength").alias("topic", "mass"))
        .withColumn("probability", F.floor(probability * 1e12) / 1e12)
        .withColumn("term_rank", F.row_number().over(rank_window))
        .filter(F.col("term_rank") <= num_terms)
        .select(
            "symbol", "topic", "term_rank", "term", "probability", "vocabulary_size"
        )
    )
