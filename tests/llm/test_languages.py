"""Test language identification against a per-block compression reference and on held-out documents."""

import random
import re
import unicodedata
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import sample_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    with_conflicting_columns,
)
from tickloom.llm import jobs, languages

# Three synthetic languages for testing.
SYLLABLES_BY_LANGUAGE = {
    "ka": "ka ko ku ta to mi nu ra",
    "sh": "sch ein ung er ach lö ze",
    "ци": "ци на ро ст ол ви",
}
TEXTS_WITHOUT_LETTERS = [None, "", " \n", "12 + 34 = 46", "😀 ²", "́"]


def generate_language_text(lang, seed, n_words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_labelled_df(spark, rows, n_partitions=3):
    return create_docs_df(spark, rows, n_partitions).withColumnRenamed("source", "lang")


TRAINING_ROWS = [
    (seed, generate_language_text(lang, seed, 60), lang)
    for lang, count in zip(SYLLABLES_BY_LANGUAGE, (30, 50, 20))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return languages.train_dictionaries(
        create_labelled_df(spark, TRAINING_ROWS), dictionary_bytes=4096
    )


def reference_prediction(text, dictionaries):
    if not any(map(str.isalpha, text or "")):
        return "und", 0, 0.0, "und"
    normalized = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    data = re.sub(" +", " ", f" {normalized} ").encode()
    compressed_sizes = {}
    for lang, dictionary in dictionaries.items():
        compress = languages.build_compressor(dictionary).compress
        compressed_sizes[lang] = sum(
            len(compress(data[start : start + 4096]))
            for start in range(0, len(data), 4096)
        )
    closest, (best_size, second_best_size, *_) = min(
        compressed_sizes, key=compressed_sizes.get
    ), sorted(compressed_sizes.values())
    margin = second_best_size - best_size
    return (
        closest,
        margin,
        margin / (margin + 2 + 0.02 * best_size),
        closest if margin >= 2 + 0.02 * best_size else "und",
    )


def predict_languages(spark, texts, dictionaries):
    return (
        languages.detect_languages(
            create_docs_df(spark, enumerate(texts)), dictionaries
        )
        .orderBy("doc_id")
        .collect()
    )


def test_predictions_match_per_block_compression_reference(spark, dictionaries):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(TEXTS_WITHOUT_LETTERS),
        *(
            (9, generate_language_text(lang, "new", n))
            for lang in SYLLABLES_BY_LANGUAGE
            for n in (1, 9, 2000)
        ),
    ]
    predictions = languages.detect_languages(
        with_conflicting_columns(
            create_docs_df(spark, rows), "language", "lead", "lang"
        ),
        dictionaries,
    )
    expected = [
        (doc_id, "mine", *reference_prediction(text, dictionaries))
        for doc_id, text, *_ in rows
    ]
    columns = "doc_id", "lang", "closest", "lead", "confidence", "language"
    assert sort_rows(predictions.select(*columns).collect()) == sort_rows(expected)


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    (prediction,) = predict_languages(
        spark,
        [
            f"{generate_language_text('ka', 1, 3000)} {generate_language_text('sh', 1, 30_000).upper()}"
        ],
        dictionaries,
    )
    assert prediction.language == "sh"


def test_rejects_low_margins_and_breaks_ties_by_language_frequency(spark, dictionaries):
    unknown, tied, confident = predict_languages(
        spark,
        ["λόγος και μύθος " * 40, "q", generate_language_text("ци", "new", 12)],
        dictionaries,
    )
    assert (
        unknown.language == "und"
        and unknown.closest in SYLLABLES_BY_LANGUAGE
        and unknown.confidence < 0.5
    )
    assert (tied.closest, tied.lead, tied.language) == ("sh", 0, "und")
    assert confident.language == "ци" and 0.5 < confident.confidence < 1


def test_dictionaries_respect_size_limit_and_ignore_duplicates_ids_and_order(
    spark, dictionaries
):
    assert list(dictionaries) == ["sh", "ka", "ци"]
    assert all(
        4096 - 256 < len(dictionary) <= 4096 for dictionary in dictionaries.values()
    )
    invalid_rows = [
        (1, generate_language_text("ka", 99, 50), None),
        (2, None, "ka"),
        (3, "1 2 3", "digits"),
        (4, "", "digits"),
    ]
    noisy_rows = (
        [(None, *row[1:]) for row in reversed(TRAINING_ROWS)]
        + [TRAINING_ROWS[0]] * 500
        + invalid_rows
    )
    assert (
        languages.train_dictionaries(
            with_conflicting_columns(
                create_labelled_df(spark, noisy_rows, 7), "draw", "turn"
            ),
            4096,
        )
        == dictionaries
    )


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    texts = [generate_language_text("ka", "new", 40), "λόγος και μύθος", None]
    predictions = [
        (row.closest, row.language)
        for row in predict_languages(spark, texts, {"ka": dictionaries["ka"]})
    ]
    assert predictions == [("ka", "ka"), ("ka", "und"), ("und", "und")]
    assert languages.train_dictionaries(create_labelled_df(spark, [])) == {}
    assert {
        (row.closest, row.confidence) for row in predict_languages(spark, texts, {})
    } == {("und", 0.0)}
    assert predict_languages(spark, [], dictionaries) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        languages.train_dictionaries(
            create_labelled_df(
                spark, [(n, "text", str(n)) for n in range(languages.MAX_LANGUAGES + 1)]
            )
        )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir()}/documents.parquet").to_pylist()
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 5 == 0
    ]
    predictions = jobs.language_predictions(spark, sample_dir()).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out_ids
    ) and len(predictions) == len(true_labels)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ) >= 0.95 * len(held_out_ids)

    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "secret").otherwise(
        F.col("lang")
    )
    jobs.read(spark, sample_dir()).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(
        jobs.language_predictions(spark, str(tmp_path)).collect()
    ) == sort_rows(predictions)
