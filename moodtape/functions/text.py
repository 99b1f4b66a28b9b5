"""Plain-text helpers with Unicode-aware handling of whitespace and words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    contains,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    split,
    upper,
)

from moodtape.functions.columns import ColumnOrName

# All characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"
_WORD_CHARACTER = f"[{_LETTERS_AND_DIGITS}]"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` into lowercase runs of letters and digits."""
    normalized = regexp_replace(text, f"[^ {_LETTERS_AND_DIGITS}]", " ")
    return array_remove(split(lower(normalized), " "), "")


def contains_keyword(
    text: ColumnOrName, keyword: ColumnOrName, whole_word: bool = False
) -> Column:
    """Check whether ``text`` contains ``keyword``, ignoring case. ``whole_word`` forbids adjacent letters or digits.

    The regex is recompiled whenever the keyword changes between rows, so a cheap substring check runs first.
    """
    escaped_keyword = regexp_replace(keyword, r"\p{Punct}", r"\\$0")
    lookbehind, lookahead = (
        (f"(?<!{_WORD_CHARACTER})", f"(?!{_WORD_CHARACTER})")
        if whole_word
        else ("", "")
    )
    has_substring = contains(*(lower(upper(column)) for column in (text, keyword)))
    is_ascii = length(keyword) == octet_length(keyword)
    return (has_substring | ~is_ascii) & rlike(
        text, concat(lit(f"(?iu){lookbehind}"), escaped_keyword, lit(lookahead))
    )
