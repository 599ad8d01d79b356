"""Column expressions for cleaning, normalizing and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_STARTS_WITH_ALNUM = r"\A[\p{L}\p{N}]"
_ONLY_ASCII_WORDS_AND_SPACES = r"\A[\p{Alnum} ]*+\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, matching the source databases. Strings of spaces are preserved."""
    return when(text != "", text)


def plain(text: Column | str) -> Column:
    """Normalize text for comparing statuses and spellings: trim, lowercase and convert blanks to null."""
    return lower(empty_to_null(trim(text)))


def remove_character(text: Column | str, character: str) -> Column:
    """Remove every occurrence of ``character``, returning null if the result is empty."""
    return empty_to_null(replace(text, lit(character)))


def full_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces. A null part becomes an empty string, so its separator is kept."""
    return concat_ws(" ", *[coalesce(part, lit("")) for part in parts])


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric run, so that ``o'NEIL-smith`` becomes ``O'Neil-Smith``.

    Spark's ``initcap`` only treats spaces as word boundaries. It is used as a fast path where the result is the
    same, because it is cheaper than tokenizing the text.
    """
    tokens = regexp_extract_all(text, lit(_WORD_OR_GAP), 0)
    formatted = transform(
        tokens,
        lambda token: when(
            token.rlike(_STARTS_WITH_ALNUM), _capitalize_word(token)
        ).otherwise(token),
    )
    return when(text.rlike(_ONLY_ASCII_WORDS_AND_SPACES), initcap(text)).otherwise(
        array_join(formatted, "")
    )


def _capitalize_word(word: Column) -> Column:
    # Keep case mappings one-to-one so that formatting is idempotent. Expanding an initial ß to SS, or
    # İ to i plus a combining dot, would give a different result on a second pass.
    initial = substring(word, 1, 1)
    upper_initial = when(length(upper(initial)) == 1, upper(initial)).otherwise(initial)
    return concat(
        upper_initial, lower(replace(substr(word, lit(2)), lit("İ"), lit("i")))
    )
