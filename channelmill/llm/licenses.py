"""Detect licences by sentence matching (German, Manabe and Inoue, ASE 2010) in pure Spark SQL.

Each text is split into normalised sentences, which are mapped to the ids of the licence patterns
they match. Ordered rules then rewrite sequences of ids into licence names. All processing is
row-local, so the scan requires no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from channelmill.llm.corpus import doc_id, text_or_empty
from channelmill.llm.license_rules import (
    CATEGORIES,
    CUE_PHRASES,
    CUE_WORDS,
    NEGATION_PATTERN,
    AMBIGUOUS_PATTERN,
    LICENSING_CONTEXT_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A sentence ends at terminal punctuation followed by whitespace, or at a line that is blank or
# contains only comment markers.
SENTENCE_END = r"[.!?](?<!\bv\.)[\"')]?\s|\n[ \t\r*#/;-]*+\n"

# Id for an unrecognised sentence that mentions licensing. It prevents rules from matching across it.
UNKNOWN = "unknown"
SPEAKS_OF_LICENSING = (
    r"\b(licensed (under|to)|under (the|an?) .{0,80}license|license agreement)\b"
)

# An "all rights reserved" copyright line is treated as part of the licence directly after it.
_PREAMBLE = "(?:<copyright><rights_reserved>)*+"
_ENDINGS = "array<struct<last_word int, place int, id string>>"
_SEPARATOR = r"[^\p{L}\p{N}]+"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, detected `licenses`, strictest `category` and `sentence_ids`.

    Licences use SPDX identifiers where available, and are deduplicated in order of appearance. If
    no rule matches, the category is `unknown` when the text mentions licensing and `none` otherwise,
    including for null and empty text. Rows are scanned independently, including duplicates and rows
    with a null id. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    sentences = F.filter(split("lowered", SENTENCE_END), _has_cue)
    sentence_ids = flatten(
        transform(transform(sentences, _normalize_sentence), _match_sentence_ids)
    )
    empty_array = array().cast("array<string>")
    sequence = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    rewritten = reduce(_apply_rule, RULES, sequence)
    license_names = array_distinct(regexp_extract_all(rewritten, lit(r"\[(.*?)\]")))
    return (
        docs.select(doc_id(), lower(text_or_empty()).alias("lowered"))
        .withColumn(
            "sentence_ids",
            when(_has_cue(col("lowered")), sentence_ids).otherwise(empty_array),
        )
        .withColumn(
            "named",
            when(size("sentence_ids") > 0, license_names).otherwise(empty_array),
        )
        .withColumn("licenses", F.filter("named", _is_most_specific))
        .select(
            "doc_id",
            "licenses",
            _get_strictest_category().alias("category"),
            "sentence_ids",
        )
    )


def _has_cue(text: Column) -> Column:
    phrase_pattern = "|".join(CUE_PHRASES).replace(" ", _SEPARATOR)
    return reduce(or_, map(text.contains, CUE_WORDS)) | text.rlike(phrase_pattern)


def _normalize_sentence(sentence: Column) -> Column:
    words = regexp_replace(sentence, _SEPARATOR, " ")
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the patterns that match a sentence, ordered by match end position."""

    def find_match_ends(pattern_idx: int, name: str, regex: str) -> Column:
        def to_match_end(word: Column, word_idx: Column) -> Column:
            return when(
                word.endswith("#"), struct(word_idx, lit(pattern_idx), lit(name))
            )

        pattern = rf"\b(?:{regex})\b"
        marked_words = split(regexp_replace(sentence, pattern, "$0#"), " ")
        match_ends = array_compact(transform(marked_words, to_match_end))
        return when(sentence.rlike(pattern), match_ends.cast(_ENDINGS)).otherwise(
            array()
        )

    matches = concat(
        *(
            find_match_ends(idx, *item)
            for idx, item in enumerate(SENTENCE_PATTERNS.items())
        )
    )
    combined_pattern = rf"\b(?:{'|'.join(SENTENCE_PATTERNS.values())})\b"
    is_unambiguous = regexp_replace(sentence, AMBIGUOUS_PATTERN, "#").rlike(
        combined_pattern
    )
    has_license_context = sentence.rlike(LICENSING_CONTEXT_PATTERN) | is_unambiguous
    is_match = (
        sentence.rlike(combined_pattern)
        & has_license_context
        & ~sentence.rlike(NEGATION_PATTERN)
    )
    return (
        when(is_match, sort_array(matches)["id"])
        .when(sentence.rlike(SPEAKS_OF_LICENSING), lit([UNKNOWN]))
        .otherwise(array())
    )


def _apply_rule(sequence: Column, rule: LicenseRule) -> Column:
    tokens = ((token.rstrip("?*+"), token) for token in rule.sequence.split())
    pattern = "".join(
        f"(?:<{name}>){token.removeprefix(name)}" for name, token in tokens
    )
    return regexp_replace(sequence, _PREAMBLE + pattern, f"[{rule.license}]")


def _is_most_specific(name: Column) -> Column:
    """Return false for an unversioned licence name if a versioned form was also detected."""
    versioned_pattern = concat(lit("^"), name, lit(r"-\d\."))
    return ~exists("named", lambda other: rlike(other, versioned_pattern))


def _get_strictest_category() -> Column:
    def match_category(category: str) -> Column:
        names = sorted({rule.license for rule in RULES if rule.category == category})
        return when(arrays_overlap("licenses", lit(names)), category)

    mentions_licensing = exists("sentence_ids", lambda name: name != "copyright")
    fallback_category = when(mentions_licensing, UNKNOWN).otherwise("none")
    return coalesce(*map(match_category, CATEGORIES), fallback_category)
