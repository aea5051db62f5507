"""Word tokenisation for titles, descriptions and comments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# HTML tags, character entities and URLs are stripped because they carry no topic information.
MARKUP_PATTERN = r"</?[a-zA-Z][^<>]*>|&#?\w+;|https?://\S+"
WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]+"


def words(text: Column) -> Column:
    """Extract lowercase words of two or more letters or digits in any script, preserving order."""
    plain_text = regexp_replace(coalesce(text, lit("")), MARKUP_PATTERN, " ")
    return regexp_extract_all(lower(plain_text), lit(WORD_PATTERN), 0)
