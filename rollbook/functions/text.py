"""Column expressions for string matching and normalization."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

# Placeholder strings that the export uses for missing values.
NULL_SENTINEL = "NULL"
NULL_PLACEHOLDERS = (NULL_SENTINEL, "")

_WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_missing(text: Column) -> Column:
    """Check whether the string is null or one of the export's null placeholders."""
    return text.isNull() | text.isin(*NULL_PLACEHOLDERS)


def is_blank(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")


def null_if_in(text: Column, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters and digits: ``o'kel-vane 2ND`` gives ``O'Kel-Vane 2nd``.

    ``initcap`` starts words only after spaces. It is several times faster, so it still serves
    the texts that have no other separator.
    """

    def capitalize_token(token: Column) -> Column:
        word = concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))
        return when(token.rlike(r"\A[\p{L}\p{Nd}]"), word).otherwise(token)

    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR), 0)
    capitalized = array_join(transform(tokens, capitalize_token), "")
    return when(matches(text, "[a-zA-Z0-9 ]*+"), initcap(text)).otherwise(capitalized)


def without_accents(text: Column) -> Column:
    """Strip diacritics from Latin letters."""
    letters = (chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    accented = [letter for letter, base in bases.items() if base != letter]
    unaccented = translate(
        text, "".join(accented), "".join(bases[letter] for letter in accented)
    )
    return regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")
