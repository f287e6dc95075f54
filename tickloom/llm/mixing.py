"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in seeded order into a circular sequence and split into blocks.
Blocks are allocated by highest quotient, one shard at a time, so every prefix of the shards is itself
a proportional allocation. Each source fills its quotas with consecutive blocks from a seeded starting
block, truncating the last one at its target; each additional pass over the sequence is another epoch.
Planning on the driver needs only one row per source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import ranges
from tickloom.llm.scratch import materialize_result
from tickloom.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_SPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
MAX_SOURCES = 200_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (missing sources get 0), or a function that takes
    all sources, sorted by code point with null last, and returns their weights. The target word count is
    ``volume`` times that of the corpus, and each source is read at most ``max_epochs`` times. Blocks contain
    ``block_words`` words. The remainder of a source's target forms a final partial block, so rounding never
    drops a small source.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shards: int = 16
    seed: int = 0


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Split ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (total - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return targets


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate ``seats`` to parties by highest quotient ``votes / (2k + 1)``, breaking ties by lowest index.

    A conservative divisor allocates most seats up front, so only the last few quotients are enumerated.
    """
    if not seats:
        return np.zeros(len(votes), np.int64)
    shares = votes / votes.sum()
    guaranteed = np.floor(shares * max(seats - len(votes), 0) + 0.5).astype(np.int64)
    contested = (
        np.floor(shares * (seats + len(votes)) + 0.5).astype(np.int64) - guaranteed
    )
    parties = np.repeat(np.arange(len(votes)), contested)
    quotients = votes[parties] / (2 * ranges(guaranteed, contested) + 1)
    winners = parties[np.argsort(-quotients, kind="stable")[: seats - guaranteed.sum()]]
    return guaranteed + np.bincount(winners, minlength=len(votes))


def shard_quotas(targets: np.ndarray, block_words: int, shards: int) -> np.ndarray:
    """Return block counts per source (row) and shard (column). Shard sizes differ by at most one block."""
    blocks = np.ceil(targets / block_words)
    cumulative = [
        sainte_lague(blocks, int(blocks.sum()) * shard // shards)
        for shard in range(shards + 1)
    ]
    return np.diff(cumulative, axis=0).T


def allocate_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``pieces`` and their word count ``taken`` to ``docs``.

    A piece is a span of ``n_words`` words starting at ``first_word``, assigned to ``shard`` on pass ``turn``
    over the source. Null is treated as a regular source. Null or blank texts have size 0 and no pieces.
    Duplicate rows count as separate documents, ids may be null, and existing columns with output names are
    overwritten. The result depends on the rows and the seed, not on partitioning. Empty input gives empty
    output. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    output_cols = ["size", "source_size", "target", "pieces"]
    df = _assign_offsets(docs.drop(*output_cols), config)
    pieces = F.flatten(F.transform("laps", _shard_overlaps))
    return (
        df.withColumn("pieces", pieces)
        .select("row.*", *output_cols)
        .withColumn("taken", _total_words("pieces"))
    )


def mix(
    docs: DataFrame, config: MixConfig, shard_column: str | None = "shard"
) -> DataFrame:
    """Return the mixed corpus: one row per document per epoch that selects it, with the shard it starts in.

    Texts are kept whole, except for the two per source where its first block starts and its last block ends.
    Edge cases are handled as in ``allocate_documents``. If ``shard_column`` is None, the output has the same
    columns as ``docs``.
    """
    shard_cols = [F.col("pieces")[0].shard.alias(shard_column)] if shard_column else []
    with_offsets = _assign_offsets(
        docs.drop(shard_column) if shard_column else docs, config
    )
    pieces_by_epoch = F.filter(
        F.transform("laps", _shard_overlaps), lambda pieces: F.size(pieces) > 0
    )
    exploded = with_offsets.select(
        "row", "size", F.explode(pieces_by_epoch).alias("pieces")
    )
    first_word = F.col("pieces")[0].first_word
    length = _total_words("pieces")
    words = F.regexp_extract_all("row.text", F.lit(WORD_WITH_SPACE_PATTERN), 0)
    sliced_text = F.array_join(
        F.slice(words, (first_word + 1).cast("int"), length.cast("int")), ""
    )
    text = F.when(length == F.col("size"), F.col("row.text")).otherwise(sliced_text)
    return exploded.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*", *shard_cols
    )


def _total_words(pieces_col: str) -> Column:
    return F.aggregate(
        pieces_col, F.lit(0).cast("long"), lambda acc, piece: acc + piece.n_words
    )


def _assign_offsets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Join rows to their source's plan and add ``laps``, the row's word offset into the selection on each pass.

    Offsets use a two-level prefix sum, within and across hash ranges, to spread a skewed source over partitions.
    """
    spark = docs.sparkSession
    sort_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    rows = docs.select(
        F.struct("*").alias("row"),
        # Encode the source as a non-null key so that the join and the window below share one shuffle.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("tape"),
        F.shiftrightunsigned(
            sort_hash, 64 - (4 * get_shuffle_partitions(spark)).bit_length()
        ).alias("stretch"),
        F.struct(
            sort_hash, F.xxhash64(F.struct("*").dropFields("text").cast("string"))
        ).alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    range_sizes = materialize_result(
        rows.groupBy("tape", "stretch").agg(F.sum("size").alias("size")), "mix"
    )
    source_sizes = (
        range_sizes.groupBy("tape").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"a recipe weighs {MAX_SOURCES} sources at most; group them first"
        )
    range_starts = range_sizes.select(
        "tape", "stretch", _words_before(["tape"], "stretch").alias("start")
    )
    plans = range_starts.join(
        spark.createDataFrame(_plan_shards(dict(sorted(source_sizes)), config)), "tape"
    )
    position = (
        F.col("start") + _words_before(["tape", "stretch"], "draw") - F.col("origin")
    )
    epochs = F.sequence(F.lit(0), F.lit(config.max_epochs))
    return (
        rows.join(plans, ["tape", "stretch"])
        .withColumn("position", position)
        .withColumn(
            "laps",
            F.transform(
                epochs, lambda turn: F.col("position") + turn * F.col("source_size")
            ),
        )
    )


def _words_before(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _plan_shards(source_sizes: dict[str, int], config: MixConfig) -> pa.Table:
    """Return each source's starting offset and its shard ``bounds``, in words relative to that offset."""
    sources = [key[1:] if key.startswith("=") else None for key in source_sizes]
    weight_spec = config.weights
    weights = (
        weight_spec(sources)
        if callable(weight_spec)
        else [weight_spec.get(source, 0) for source in sources]
    )
    sizes = np.array(list(source_sizes.values()), np.int64)
    caps = sizes * config.max_epochs
    targets = capped_targets(
        np.array(weights, float), caps, config.volume * sizes.sum()
    )
    block_words = config.block_words
    target_words = targets.round().astype(np.int64)
    blocks = np.pad(
        shard_quotas(target_words, block_words, config.shards).cumsum(axis=1),
        ((0, 0), (1, 0)),
    )
    hashes = np.array(
        [xxh3_64_intdigest(key.encode(), config.seed) >> 1 for key in source_sizes],
        np.int64,
    )
    return pa.table(
        {
            "tape": pa.array(list(source_sizes), pa.string()),
            "source_size": sizes,
            "target": targets,
            "origin": hashes % np.maximum(sizes // block_words, 1) * block_words,
            "bounds": pa.array(
                np.minimum(blocks * block_words, target_words[:, None]).tolist(),
                pa.list_(pa.int64()),
            ),
        }
    )


def _shard_overlaps(lap: Column, turn: Column) -> Column:
    """Return the non-empty shard overlaps of a document that starts ``lap`` words into the selection."""
    bounds = F.col("bounds")

    def compute_overlap(stop: Column, shard: Column) -> Column:
        start = F.greatest(lap, bounds[shard])
        return F.struct(
            shard.alias("shard"),
            turn.alias("turn"),
            (start - lap).alias("first_word"),
            (F.least(lap + F.col("size"), stop) - start).alias("n_words"),
        )

    overlaps = F.transform(F.slice(bounds, 2, F.size(bounds)), compute_overlap)
    return F.filter(overlaps, lambda piece: piece.n_words > 0)
