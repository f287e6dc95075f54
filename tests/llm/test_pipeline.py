from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs
from tickloom.llm.scratch import scratch

PASSAGE = generate_text("passage", 55)
ROWS = [(i, generate_text(i, 200), "ab"[i % 2]) for i in range(40)] + [
    (50, generate_text(0, 200), "a"),
    (51, generate_text(1, 200) + " more", "a"),
    (52, f"{generate_text(52, 100)} {PASSAGE}", "a"),
    (53, f"{generate_text(53, 100)} {PASSAGE}", "a"),
    *EDGE_CASE_ROWS,
]


def test_each_stage_applies_its_transformation(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, ROWS), "size", "kept", "ids", "id"
    ).selectExpr("*", "0L AS n_chars")
    input_columns, stage_outputs = docs_df.columns, []
    with scratch(spark, "test") as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.columns == input_columns
            docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
            stage_outputs.append(docs_df.collect())
    filtered, deduplicated, repeats_removed, mixed, encoded = stage_outputs
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]
    assert Counter(row[0] for row in ROWS) - id_counts[0] == Counter(
        [900, 901, 902, 903, 904, 906, None]
    )
    assert (
        id_counts[0] - id_counts[1] == Counter([50, 51, 907])
        and id_counts[1] == id_counts[2]
    )
    assert [row.doc_id for row in repeats_removed if PASSAGE[9:] in row.text] == [52]
    assert {
        row.doc_id
        for row in repeats_removed
        if row.text not in {original.text for original in deduplicated}
    } == {53}
    assert id_counts[3][0] >= 2 and all(row.n_chars == len(row.text) for row in mixed)
    assert all(row.kept == "mine" for row in filtered + mixed)
    reference_tokenizer = SentencePieceProcessor(
        model_file=jobs.tokenizer_file(jobs.PIECE_MODEL)
    )
    assert sorted(
        reference_tokenizer.decode(row.ids) for row in encoded if row.lossless
    ) == sorted(row.text for row in mixed)


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()


def test_each_stage_handles_null_and_empty_text_independently(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [(1, None, None), (2, "", "a"), (3, generate_text(3, 60), None)]
        ),
        "shard",
        "pieces",
    )
    ids_by_stage = [
        {row.doc_id for row in stage(spark, docs_df, str(tmp_path)).collect()}
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_by_stage == [{3}, {1, 3}, {1, 2, 3}, {3}, {1, 2, 3}]
