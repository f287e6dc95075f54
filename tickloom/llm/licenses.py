"""License detection using ordered regex patterns, with keyword prefiltering and overlap resolution."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, annotate
from tickloom.llm.license_rules import LICENSE_PATTERNS, LicensePattern
from tickloom.llm.words import NON_ALPHANUMERIC

NORMALIZATION_TABLE = bytes(
    0x20 if code in NON_ALPHANUMERIC else code for code in range(256)
).lower()
# Matches the delimiter before a number that starts a sentence (except "v. 2"), paragraph or list item.
NUMBERED_CLAUSE_START = re.compile(
    rb"(?:[.!?;](?<!\b[vV]\.)[)\]\"']?\s|\n\r?\n)[\s(#*/-]{0,40}(?=\d)|\n[ \t]*+(?=\d[.)]\s)"
)
COPYRIGHT_SIGN = "©".encode()
DETECTION_SCHEMA = "struct<label: string, priority: int, start: int, end: int, word: long, suppressed: boolean>"


@dataclass
class Detection:
    """A match spanning the UTF-8 byte range ``start:end``, beginning at the zero-based word offset ``word``."""

    label: str
    priority: int
    start: int
    end: int
    word: int = 0
    suppressed: bool = False


def detect_licenses(
    docs: DataFrame, patterns: Sequence[LicensePattern] = LICENSE_PATTERNS
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the unsuppressed ``licenses`` and a ``score`` to ``docs``.

    The score is the highest confidence, from 0 to 1, among unsuppressed detections. A null or empty text
    has no words, no detections and a score of 0. Each row's full text is scanned independently, so ids may be
    null or duplicated. Existing columns with an output name are overwritten. Empty input produces empty output.
    """
    scanned_df = annotate(
        docs,
        LicenseScanner(patterns),
        f"n_words long, detections array<{DETECTION_SCHEMA}>",
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    score = F.coalesce(F.array_max(unsuppressed.priority), F.lit(0)) / 100
    return scanned_df.withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return F.array_sort(F.array_distinct(detections.label))


class LicenseScanner:
    """Tokenizes each text once and runs only the patterns whose keyword appears in it."""

    def __init__(self, patterns: Sequence[LicensePattern]):
        self._signatures = patterns
        self._gated = defaultdict(list)
        for index, pattern in enumerate(patterns):
            self._gated[pattern.keyword.encode()].append(index)
        self._keywords = frozenset(self._gated)

    def __call__(self, texts: pa.Array) -> Columns:
        word_counts, detections_per_text = zip(
            *map(self.detect, texts.cast(pa.binary()).to_pylist()), strict=True
        )
        return {
            "n_words": list(word_counts),
            "detections": [
                list(map(vars, detections)) for detections in detections_per_text
            ],
        }

    def detect(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and the detections sorted by position."""
        normalized = text.translate(NORMALIZATION_TABLE)
        words = lookup_keys = normalized.split()
        if COPYRIGHT_SIGN in text:
            lookup_keys = normalized.replace(
                COPYRIGHT_SIGN, b" %s " % COPYRIGHT_SIGN
            ).split()
        candidate_indices = sorted(
            index
            for keyword in self._keywords.intersection(lookup_keys)
            for index in self._gated[keyword]
        )
        search_text = fold(text) if candidate_indices else normalized
        detections = [
            Detection(
                _format_label(pattern, match), int(pattern.evidence), *match.span()
            )
            for pattern in (self._signatures[index] for index in candidate_indices)
            for match in pattern.regex.finditer(search_text)
        ]
        detections.sort(
            key=lambda detection: (detection.start, -detection.end, -detection.priority)
        )
        _assign_word_offsets(detections, search_text)
        _suppress_overlaps(detections)
        return len(words), detections


def fold(text: bytes) -> bytes:
    """Normalize text for pattern matching and mark numbered clauses with a newline, preserving byte offsets."""
    normalized = bytearray(text.translate(NORMALIZATION_TABLE))
    for match in NUMBERED_CLAUSE_START.finditer(text):
        normalized[match.end() - 1] = ord("\n")
    return bytes(normalized)


def _format_label(pattern: LicensePattern, match: re.Match[bytes]) -> str:
    if major := match.groupdict().get("major"):
        return f"{pattern.label}-{int(major)}.{int(match['minor'] or 0)}"
    return pattern.label


def _assign_word_offsets(detections: list[Detection], normalized: bytes) -> None:
    byte_offset = word_offset = 0
    for detection in detections:
        word_offset += len(normalized[byte_offset : detection.start].split())
        detection.word, byte_offset = word_offset, detection.start


def _suppress_overlaps(detections: list[Detection]) -> None:
    """Suppress matches contained in another match, and resolve partial overlaps in favor of the higher priority."""
    max_end = 0
    for detection in detections:
        detection.suppressed, max_end = detection.end <= max_end, max(
            max_end, detection.end
        )
    coverage_mask = bytearray(max_end)
    for detection in sorted(detections, key=lambda detection: -detection.priority):
        detection.suppressed = detection.suppressed or any(
            coverage_mask[detection.start : detection.end]
        )
        if not detection.suppressed:
            coverage_mask[detection.start : detection.end] = b"\1" * (
                detection.end - detection.start
            )
