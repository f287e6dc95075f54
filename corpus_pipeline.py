"""Corpus pipeline from raw documents to token ids: filter, deduplicate documents and passages, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed
as Parquet in shared storage and read back by the next stage, so executor loss recomputes at most one stage.
All stages except the last preserve their input columns, and empty input produces empty output.
Texts are never truncated, any value may be null, and extra columns may have any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import jobs, mixing, near_duplicates, pieces, quality, repeats
from tickloom.llm.scratch import scratch, materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the row with the smallest id per cluster.

    Null, empty and blank texts form a single cluster. Duplicate rows also collapse to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and drop texts this empties.

    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against each other.
    """
    return _recompute_n_chars(repeats.without_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source, including null, has its target share of words.

    Null, empty and blank texts have no words and are dropped. Duplicate rows count as separate documents.
    """
    return _recompute_n_chars(mixing.mix(docs, jobs.RECIPE, shard_column=None))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and flag whether the ids decode back to the original text.

    Null and empty texts produce no ids. Input columns other than ``doc_id`` and ``source`` are dropped.
    """
    model_path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    encoded = pieces.encode(
        docs.select("doc_id", "source", "text"), model_path, round_trip=True
    )
    lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    return encoded.select(
        "doc_id", "source", F.size("ids").alias("n_tokens"), "ids", lossless
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    *cleaning_stages, mix_stage, encode_stage = (stage for _, stage in STAGES)
    docs = jobs.read(spark, sf_dir)
    with scratch(spark, "corpus") as checkpoint:
        for stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        mixed = materialize_result(mix_stage(spark, docs, sf_dir), "mixed-corpus")
    return encode_stage(spark, mixed, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has changed."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
