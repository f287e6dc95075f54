"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a raw-content zstandard dictionary of sample passages for back-references. Texts are
compressed in independent blocks against that dictionary. Otherwise a long text would mostly match its own
earlier content, and its later parts would have little effect on the result.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.batches import Columns, annotate, map_chunks, cache_per_worker

UNDETERMINED = "und"
PASSAGE_BYTES, BLOCK_BYTES = 256, 4096
MAX_LANGUAGES = 500

# Use lazy matching with a four-byte minimum match. Faster levels miss most dictionary matches.
_LEVEL, _MIN_MATCH = 6, 4
# Texts sampled per required passage, to compensate for texts that are short or have no letters.
_OVERSAMPLING = 2


@dataclass(frozen=True)
class Margin:
    """Minimum lead required to accept the best language: ``bytes`` plus ``share`` times its compressed size."""

    bytes: float = 2
    share: float = 0.02

    def __post_init__(self) -> None:
        if self.bytes <= 0 or self.share < 0:
            raise ValueError(
                "a margin needs a positive number of bytes and a share of 0 or more"
            )


def train_dictionaries(
    labeled_df: DataFrame, dictionary_bytes: int = 128 << 10
) -> dict[str, bytes]:
    """Build a compression dictionary for each non-null ``lang``, ordered by descending distinct text count.

    Each dictionary holds at most ``dictionary_bytes`` and is filled round-robin from a hash-based sample of
    texts, so ids, duplicates and row order do not affect the result. Texts without letters contribute no
    passages, and a table containing only such texts yields no dictionaries. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` labels.
    """
    texts = (
        labeled_df.select("lang", "text")
        .dropna()
        .withColumn("draw", F.xxhash64("text"))
    )
    lang_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; is `lang` a label?")
    if not lang_counts:
        return {}

    sample_size = _OVERSAMPLING * dictionary_bytes / PASSAGE_BYTES
    sample_fractions = F.create_map(
        *[
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, sample_size / max(count, 1))
        ]
    )
    sampled_df = texts.filter(
        F.pmod("draw", F.lit(2**40)) < sample_fractions[F.col("lang")] * 2**40
    ).distinct()
    passages_df = map_chunks(
        sampled_df,
        _extract_passages,
        "lang string, turn int, draw bigint, passage binary",
    )
    cumulative_bytes = F.sum(F.length("passage")).over(
        Window.partitionBy("lang").orderBy("turn", "draw", "passage")
    )
    selected_df = (
        passages_df.filter(F.col("turn") * PASSAGE_BYTES < dictionary_bytes)
        .withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= dictionary_bytes)
    )
    passages_by_lang = defaultdict(list)
    for row in sorted(selected_df.collect(), key=lambda row: row.filled):
        passages_by_lang[row.lang].append(row.passage)
    sorted_counts = sorted(lang_counts, key=lambda row: (-row[1], row.lang))
    return {
        lang: b"".join(passages_by_lang[lang])
        for lang, _ in sorted_counts
        if lang in passages_by_lang
    }


def detect_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], margin: Margin = Margin()
) -> DataFrame:
    """Add the best-matching language (``closest``) and the accepted ``language`` of each full text to ``docs``.

    ``lead`` is the number of bytes the best dictionary saves over the runner-up, or over no dictionary if
    there is only one. ``confidence`` increases with ``lead`` from 0 towards 1 and equals 0.5 at ``margin``;
    below that, ``language`` is ``und``. Ties go to the earlier dictionary.

    Both columns are ``und`` with confidence 0 if the text is null, empty or has no letters, or if there are no
    dictionaries. Only the text is read, so ids may be null or duplicated. Empty input produces empty output,
    and existing columns with an output name are overwritten. A long text uses about five times its size in memory.
    """
    get_classifier = cache_per_worker(
        docs.sparkSession, partial(LanguageClassifier, dict(dictionaries))
    )
    scored_df = annotate(
        docs.drop("language"),
        lambda texts: get_classifier().compare(texts, margin),
        "closest string, lead bigint, confidence double",
    )
    return scored_df.withColumn(
        "language",
        F.when(F.col("confidence") >= 0.5, F.col("closest")).otherwise(UNDETERMINED),
    )


class LanguageClassifier:
    """Classifies texts by compressed size, using one compressor per dictionary with precomputed match tables."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        dictionaries = dictionaries or {UNDETERMINED: b""}
        self._names = np.array(list(dictionaries), object)
        baseline = [b""] if len(dictionaries) == 1 else []
        self._compressors = [
            build_compressor(content) for content in (*dictionaries.values(), *baseline)
        ]

    def compare(self, texts: pa.Array, margin: Margin) -> Columns:
        blocks_per_text = [
            list(_split_chunks(text, BLOCK_BYTES)) for text in normalize_texts(texts)
        ]
        sizes = np.array(
            [
                [
                    sum(map(len, map(compressor.compress, blocks)))
                    for blocks in blocks_per_text
                ]
                for compressor in self._compressors
            ]
        )
        lang_sizes = sizes[: len(self._names)]
        best_size = lang_sizes.min(axis=0)
        lead_bytes = np.sort(sizes, axis=0)[1] - best_size
        return {
            "closest": np.where(
                best_size > 0, self._names[lang_sizes.argmin(axis=0)], UNDETERMINED
            ),
            "lead": lead_bytes,
            "confidence": lead_bytes
            / (lead_bytes + margin.bytes + margin.share * best_size),
        }


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a block compressor that uses ``content`` as a raw-content dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize each text to lowercase words surrounded by single spaces. Texts without letters become empty."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    normalized = pc.replace_substring_regex(
        padded, r"[^\pL\pM ][^\pL\pM]*| [^\pL\pM]+", " "
    )
    return (
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), normalized, "")
        .cast(pa.binary())
        .to_pylist()
    )


def _split_chunks(text: bytes, size: int) -> Iterator[bytes]:
    return (text[start : start + size] for start in range(0, len(text), size))


def _extract_passages(rows: pa.RecordBatch, texts: pa.Array) -> Columns:
    """Extract each text's distinct passages, with ``turn`` as their hash rank for round-robin selection."""
    candidates = [
        (row_index, rank, passage)
        for row_index, text in enumerate(normalize_texts(texts))
        for rank, passage in enumerate(
            sorted(set(_split_chunks(text, PASSAGE_BYTES)), key=xxh3_64_intdigest)
        )
    ]
    row_indices, ranks, passages = zip(*candidates) if candidates else ((), (), ())
    source_rows = rows.select(["lang", "draw"]).take(pa.array(row_indices, pa.int64()))
    return {
        "lang": source_rows["lang"],
        "turn": ranks,
        "draw": source_rows["draw"],
        "passage": passages,
    }
