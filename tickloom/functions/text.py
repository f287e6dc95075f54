"""String expressions for news tokenization, symbol parsing and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column | str, min_length: int = 1) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters, digits and underscores."""
    pattern = rf"[\p{{L}}\p{{N}}_]{{{min_length},}}"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def base_asset(symbol: Column | str) -> Column:
    """Extract the base asset (the text before the first slash) from a BASE/QUOTE symbol."""
    return F.substring_index(symbol, "/", 1)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, such as ``-12.34%``."""
    return F.format_string("%.2f%%", fraction * 100)
