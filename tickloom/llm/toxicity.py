"""Toxicity scoring with a recurrent network, trained on a bounded sample and applied to every window of each text."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, annotate, cache_per_worker
from tickloom.llm.toxicity_model import ToxicityModel, fit


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 3000,
    max_bytes_per_class: int = 8 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on the texts in ``docs`` and the 0/1 labels in ``labels.toxic``, joined on ``doc_id``.

    Whole texts are sampled from each class in seeded order, up to the document and byte limits, which bound
    training memory, training time and model size. Null labels and labels without a matching document are
    ignored, and an id with conflicting labels is treated as toxic. If either class has no examples, the model
    predicts a constant score, which is low unless all examples are toxic. Texts that share an id are
    deduplicated by keeping the last in code-point order.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    matched_labels = doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
    positives, negatives = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_docs_per_class)
        for label in (True, False)
    )
    candidates = (
        texts.filter(F.octet_length("text") <= max_bytes_per_class)
        .join(F.broadcast(positives.union(negatives)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(sample_key)
    )
    sample = (
        candidates.withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes_per_class)
        .toArrow()
    )
    sample = sample.sort_by("doc_id")
    return fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool), seed
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` (0 to 1) of each text's most toxic window and ``worst_word``, the index of its first word.

    Windows cover every word regardless of text length; a null or empty text is scored as one window of padding.
    Scores depend only on the text, so ids may be null or duplicated. Existing columns with the output names are
    replaced. Ties go to the last window, and empty input produces empty output.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)

    def score_batch(texts: pa.Array) -> Columns:
        return dict(zip(("score", "worst_word"), get_model().score(texts), strict=True))

    return annotate(
        docs, score_batch, "score double, worst_word long", chunk_bytes=4 << 20
    )
