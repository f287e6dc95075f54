"""Jobs that run each LLM data operator on a full table in a data directory, using production settings.

Large outputs are summarized as counts and digests so that runs can be audited and compared.
"""

import os
from collections.abc import Sequence
from hashlib import sha256
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    alignment,
    chat,
    clustering,
    languages,
    licenses,
    mixing,
    near_duplicates,
    pieces,
    quality,
    repeats,
    search,
    token_files,
    toxicity,
)
from tickloom.llm.license_rules import MatchType
from tickloom.llm.scratch import scratch, materialize_result
from tickloom.operators.scaling.joins import disable_broadcast
from tickloom.session import get_job_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def cycling_weights(sources: Sequence[mixing.Source]) -> list[float]:
    """Return one weight per source, cycling through 3, 1, 2 in source order."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


RECIPE = mixing.MixConfig(cycling_weights, volume=1.5, max_epochs=2)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, which is excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def source_mix(
    spark: SparkSession, data_dir: str, *, recipe: mixing.MixConfig = RECIPE
) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target.

    ``shards`` and ``shard_words`` give the output shard and word count of each piece of the document.
    """
    allocated_df = mixing.allocate_documents(read(spark, data_dir), recipe)
    shard_cols = F.col("pieces.shard").alias("shards"), F.col("pieces.n_words").alias(
        "shard_words"
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *shard_cols
    )


def similar_documents(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` BM25 matches in the corpus for each query.

    The queries are the full texts of the documents whose id is a multiple of 50.
    """
    docs = read(spark, data_dir)
    queries_df = docs.filter(F.col("doc_id") % 50 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    with scratch(spark, "index") as materialize:
        return search.search(materialize(search.build_index(docs)), queries_df, k)


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: quality.Policy = quality.STANDARD_POLICY,
) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and results under the minimal and given policies."""
    return quality.apply_policy(
        quality.ledger(read(spark, data_dir).select("doc_id", "text")), policy
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps()).alias("base_failed"),
        *("kept", "fail_bits", "policy"),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Reconstruct and render a chat log, then parse and hash each conversation's turns and loss spans.

    Segments are parsed independently, and single-segment conversations are hashed before aggregation.
    For multi-segment conversations, only the two strings to be hashed are collected per conversation.
    """
    turns = chat.parse_turns(F.col("formatted"))
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_text = F.array_join(
        chat.extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    segments_df = chat.render_conversations(
        chat.reconstruct_messages(events)
    ).withColumns({"turns": turns, "loss": loss_text})
    first_segment = F.min(chat.turn_segment_id())
    last_segment = F.max(chat.turn_segment_id())
    bounds_df = events.groupBy("conv_id").agg(
        first_segment.alias("segment"), (first_segment == last_segment).alias("whole")
    )
    flagged_df = segments_df.join(
        disable_broadcast(bounds_df), ["conv_id", "segment"], "left"
    ).fillna(False, "whole")

    def hash_segments(text: Column) -> Column:
        parts = F.sort_array(
            F.collect_list(
                F.when(~F.col("whole"), F.struct("segment", text.alias("text")))
            )
        )
        return F.coalesce(
            F.max(F.when(F.col("whole"), F.sha2(text, 256))),
            F.sha2(F.array_join(parts.text, ""), 256),
        )

    return flagged_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_segments(F.array_join(turn_texts, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_segments(F.col("loss")).alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the holdout labels."""
    docs = read(spark, data_dir).select("doc_id", "text")
    held_out = _is_held_out()
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier document, with a digest of the remaining text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(
        read(spark, data_dir).select("doc_id", "text"), window
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, with ``kept`` marking the class representative."""
    classes_df = near_duplicates.duplicate_classes(read(spark, data_dir))
    return classes_df.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def piece_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's SentencePiece ids and decoded text, and count the bytes covered by its token spans."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    encoded_df = pieces.encode(
        read(spark, data_dir).select("doc_id", "text"), model_path, round_trip=True
    )
    aligned_bytes = F.coalesce(
        F.try_element_at("ends", F.lit(-1)) - F.get("starts", 0), F.lit(0)
    ).cast("long")
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        aligned_bytes.alias("aligned_bytes"),
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back to report each document's offset and checksum."""
    tokens_dir = get_job_dir(spark, "tokens", output_dir)
    token_files.write_tokens(
        read(spark, data_dir),
        tokens_dir,
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
        end_id=0,
    )
    stored_df = token_files.read_documents(spark, tokens_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, including phrase matches suppressed by a more specific pattern."""
    scanned_df = licenses.detect_licenses(
        read(spark, data_dir).select("doc_id", "text")
    )
    phrase_matches = F.filter(
        "detections", lambda detection: detection.priority == int(MatchType.PHRASE)
    )
    base_labels = licenses.distinct_labels(phrase_matches)
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches.word).alias("first_word"),
        F.array_max(phrase_matches.word).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained without the holdout split.

    ``lang_pred`` is the best match regardless of margin; ``lang_accepted`` is ``und`` if the margin is too small.
    """
    docs = read(spark, data_dir)
    predictions_df = languages.detect_languages(
        docs.select("doc_id", "text"),
        languages.train_dictionaries(docs.filter(~_is_held_out())),
    )
    return predictions_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        F.col("language").alias("lang_accepted"),
        F.col("lead").alias("lead_bytes"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its token pairs."""
    tokenizer_paths = [
        tokenizer_file(name, tokenizer_dir) for name in (BYTE_TOKENIZER, PIECE_MODEL)
    ]
    docs = read(spark, data_dir).select("doc_id", "text")
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    with scratch(spark, "alignments") as materialize:
        aligned_df = materialize(alignment.align(docs, *tokenizer_paths).drop("text"))
        support_df = alignment.with_support(
            aligned_df, materialize(alignment.count_token_pairs(aligned_df))
        )
        report_df = support_df.select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest
        )
        return materialize_result(report_df, "alignment-report")


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 64,
    k: int = 40,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """Return each valid embedding's cluster, squared distance, cluster and total inertia, and centroid digest.

    Distances and inertias that overflow 64 bits are null.
    """
    embeddings_df = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = clustering.fit(
        embeddings_df, clustering.Quantizer(dimensions), k, rounds, seed
    )

    def lookup_by_cluster(values: list) -> Column:
        return F.get(
            F.lit(list(map(str, values))).cast("array<string>"), F.col("cluster")
        )

    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in model.centroids
    ]
    return clustering.assign(embeddings_df, model).select(
        "vec_id",
        "cluster",
        "distance",
        lookup_by_cluster(model.inertias).try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(model.inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
    )
