"""Street name formatting and text normalization for comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

# Portuguese accented letters and their base letters, aligned by position.
ACCENTED_LETTERS = "áàâãäçéèêëíìîïñóòôõöúùûü"
BASE_LETTERS = "aaaaaceeeeiiiinooooouuuu"
# The same accents as combining marks: grave, acute, circumflex, tilde, diaeresis and cedilla.
ACCENT_MARKS = "\u0300\u0301\u0302\u0303\u0308\u0327"


def null_to_empty(text: Text) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Text) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def format_street(street_type: Text = "tlo_tx", name: Text = "log_no") -> Column:
    """Join type and name with a space. Nulls count as empty, so the result is at least a space."""
    return F.concat(null_to_empty(street_type), F.lit(" "), null_to_empty(name))


def is_blank(text: Text) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.trim(null_to_empty(text)) == ""


def ignoring_case(text: Text) -> Column:
    """Lowercase and trim trailing spaces to match a case-insensitive database collation."""
    return F.lower(F.rtrim(text))


def search_form(text: Text) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return F.lower(empty_to_null(F.trim(text)))


def plain_words(text: Text) -> Column:
    """Normalize to single-spaced lowercase words without accents or punctuation."""
    unaccented = F.translate(
        F.lower(text), ACCENTED_LETTERS + ACCENT_MARKS, BASE_LETTERS
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def trigrams(text: Text) -> Column:
    """Extract all code point trigrams in order, including duplicates."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1)
