"""Unicode-aware text expressions."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylens.functions.numbers import as_column

WHITE_SPACE = r"\p{IsWhite_Space}"

# A word consists of Unicode letters, digits and underscores. Testing the ASCII class first avoids a Unicode lookup
# for most characters.
WORD_CHARACTER = r"[\w\p{L}\p{N}]"
SEPARATOR = r"[\W&&[^\p{L}\p{N}]]"
WORD_END = f"(?!{WORD_CHARACTER})"

_OUTER_WHITE_SPACE = rf"^{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"

# Maps accented lowercase Latin letters to their base letters.
_UNACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def slug(phrase: Column | str) -> Column:
    """Convert a search phrase to a filename slug of lowercase ASCII words joined by underscores."""
    return F.array_join(
        F.regexp_extract_all(F.lower(phrase), F.lit("[a-z0-9]+"), 0), "_"
    )


def unslug(text: Column | str) -> Column:
    """Convert a slug back to a search phrase by replacing underscores with spaces."""
    return F.translate(text, "_", " ")


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of letters and decimal digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{javaLetterOrDigit}+"), 0)


def unaccented_words(text: Column | str) -> Column:
    """Remove precomposed and combining Latin accents, then tokenize with ``words``. Null returns an empty array."""
    without_marks = F.regexp_replace(F.lower(null_to_empty(text)), r"\p{M}", "")
    return words(
        F.translate(without_marks, "".join(_UNACCENTED), "".join(_UNACCENTED.values()))
    )


def fingerprint(value: Column | str) -> Column:
    """Return a 64-bit hash of a value for change detection, to avoid shuffling long texts."""
    return F.xxhash64(value, F.isnull(value))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order, or '' if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
