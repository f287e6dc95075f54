"""Small synthetic corpora with the edge cases that every operator must handle."""

import random

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
SYLLABLES = "ka lo mi ren tu sa vel or pi ne dé ßu ło ти".split()


def generate_text(seed, n_words):
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_ROWS = [
    (900, None, "web"),
    (901, "", None),
    (902, " \t\n\v\f\r ", "web"),
    (903, "x", "books"),
    (904, "naïve café 😀 ▁ 漢字 ﬁ İ \x00 \x1c  end <|endoftext|> <s>  ", "Ünï"),
    (905, generate_text("long", 25_000), "books"),
    (906, "ab" * 3000, "web"),
    (907, generate_text("twice", 70), "web"),
    (907, generate_text("twice", 70), "web"),
    (908, generate_text("one id", 70), "web"),
    (908, generate_text("two texts", 70), None),
    (None, generate_text("no id", 70), "web"),
    (None, None, None),
    (-3, generate_text("negative", 70), ""),
]

# Synthetic texts, deliberately corrupted for testing.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": (generate_text(2, 30) + " ") * 4,
    "symbol_heavy": generate_text(3, 80).replace(" ", " | "),
    "odd_word_length": generate_text(4, 900).replace(" ", ""),
    "few_letter_words": " ".join(map(str, range(1000, 1100))),
    "shouting": generate_text(5, 80).upper(),
    "duplicate_line_text": generate_text(6, 60) + ("\n" + "z" * 200) * 5,
    "broken_encoding": generate_text(7, 80).replace("a", "�").replace("o", "�"),
    "duplicate_lines": generate_text(8, 72) + "\nmenu" * 6,
    "bullet_list": "- " + generate_text(9, 80).replace("\n", "\n- "),
    "teasers": generate_text(10, 80).replace("\n", "...\n"),
    "too_long": generate_text(11, 100_001),
}


def create_docs_df(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(docs, *column_names):
    """Add columns that collide with output or temporary columns, plus one with a dot and a backtick in its name."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "row", "a.``b"))
    )


def write_documents(spark, data_dir, rows):
    """Write the rows as the ``documents`` table and return the data directory."""
    create_docs_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
