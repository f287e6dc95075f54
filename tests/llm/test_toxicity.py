import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import gru, jobs, toxicity, toxicity_model
from tickloom.llm.words import split_terms

# Synthetic words used in place of real insults.
INSULTS = ["grubnak", "snorfwit", "blaggard", "zugface"]


def generate_document_text(doc_id, is_toxic):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 30 + doc_id % 200).split()
    for _ in range(is_toxic * (1 + len(words) // 60)):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in gru.init_weights(3, 4, rng).items()
    }
    vectors = rng.normal(size=(6, 3))
    windows = rng.integers(0, 6, (3, 5))
    d_logits = rng.normal(size=3)

    def forward():
        return gru.ForwardPass(
            weights, gru.project_inputs(weights, vectors), windows, learning=True
        )

    weight_grads, vector_grads = forward().gradients(vectors, d_logits)
    for values, gradient in [
        (vectors, vector_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        baseline_logits = forward().logits
        values += perturbation
        assert (forward().logits - baseline_logits) @ d_logits == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_overlap_and_cover_every_word():
    lengths = [0, 1, 48, 49, 88, 89, 500]
    texts = [" ".join(f"w{length}x{i}" for i in range(length)) for length in lengths]
    windows = toxicity_model.Windows.over(split_terms(pa.array(texts)))
    assert np.diff(windows.offsets).tolist() == [1, 1, 1, 2, 2, 3, 13]
    assert np.unique(windows[:]).tolist() == list(range(sum(lengths) + 1))


def test_held_out_texts_are_classified_without_label_leakage(spark, tmp_path):
    true_labels = {doc_id: int(doc_id % 7 == 0) for doc_id in range(700)}
    long_toxic_row = (1000, generate_text("long", 25_000) + " Snorfwit! ka grubnak")
    rows = [
        *(
            (doc_id, generate_document_text(doc_id, is_toxic))
            for doc_id, is_toxic in true_labels.items()
        ),
        long_toxic_row,
        *EDGE_CASE_ROWS,
    ]
    labels = [
        (doc_id, is_toxic ^ is_held_out(doc_id))
        for doc_id, is_toxic in true_labels.items()
    ]
    labels += [(None, 1), (1, None), (2, 0), (2, 0), (900, 0), (5000, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual = jobs.toxicity_scores(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    held_out_rows = [
        row for row in actual if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == set(
        filter(is_held_out, true_labels)
    )
    assert sum(row.predicted != true_labels[row.doc_id] for row in held_out_rows) <= 2
    (flagged,) = [
        row for row in actual if row.predicted and row.doc_id not in true_labels
    ]
    assert flagged.doc_id == 1000 and flagged.worst_word > 24_900


def test_model_generalises_to_new_spellings_without_overfitting_duplicates():
    labels = np.array([doc_id % 7 == 0 for doc_id in range(700)] + [True] * 40)
    texts = [
        generate_document_text(doc_id, doc_id % 7 == 0) for doc_id in range(700)
    ] + [generate_document_text(196, True) + " harmless"] * 40
    scores, _ = toxicity_model.fit(pa.array(texts), labels).score(
        pa.array(["ka snorfwitted lo", "ka harmless lo"])
    )
    assert scores[0] > 0.5 > scores[1]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train(
        create_docs_df(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    docs_df = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS), "score", "toxic"
    )
    assert [
        row.score for row in toxicity.score(docs_df, model).collect()
    ] == pytest.approx([0.1] * len(EDGE_CASE_ROWS))
    assert toxicity.score(create_docs_df(spark, []), model).isEmpty()


def reference_logit(weights, vectors):
    def run_gru(direction, inputs):
        state = np.zeros(toxicity_model.HIDDEN_SIZE)
        for vector in inputs:
            input_proj = [
                vector @ weights["input"][direction, gate]
                + weights["bias"][direction, gate, 0]
                for gate in range(3)
            ]
            recurrent_proj = [
                state @ weights["recurrent"][direction, gate] for gate in range(3)
            ]
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - recurrent_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * recurrent_proj[2]
            )
            yield state

    states = np.hstack(
        [list(run_gru(0, vectors)), list(run_gru(1, vectors[::-1]))[::-1]]
    )
    attention_weights = np.exp(
        np.tanh(states @ weights["attention"]) @ weights["query"]
    )
    return (
        (attention_weights * states).sum(axis=0)
        / attention_weights.sum()
        @ weights["output"]
        + weights["intercept"]
    ).item()


def test_scores_match_reference_forward_pass_over_all_windows():
    labels = np.arange(40) % 2 == 1
    model = toxicity_model.fit(
        pa.array([generate_document_text(doc_id, doc_id % 2) for doc_id in range(40)]),
        labels,
    )
    window = toxicity_model.WINDOW
    stride = toxicity_model.STRIDE
    texts = [
        "",
        "grubnak!",
        generate_document_text(77, False),
        generate_document_text(150, True),
        "ka " * (3 * window),
    ]
    for text, score, worst_word in zip(
        texts, *model.score(pa.array(texts)), strict=True
    ):
        words = split_terms(pa.array([text]))
        vectors = [*model.vocabulary_vectors(words)[words.ids]] if text else []
        vectors += [
            *model.vocabulary_vectors(replace(words, vocabulary=pa.array([""])))
        ] * (window - len(vectors))
        starts = {*range(0, len(vectors) - window, stride), len(vectors) - window}
        logit, start = max(
            (reference_logit(model.weights, vectors[i : i + window]), i) for i in starts
        )
        assert (score, worst_word) == (
            pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5),
            start,
        )
