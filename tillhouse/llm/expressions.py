"""Column expressions over whole texts."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
"""The ASCII white space that separates words, as the inside of a character class."""

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once.

    An expression that is named inside a lambda is computed anew for every element, which makes work on a text
    quadratic. A lambda's own variable is not.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The integers from 0 to ``count - 1``; none if the count is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def is_not_blank(text: Column) -> Column:
    """Whether the text holds anything but white space."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def split_words(text: Column | str) -> Column:
    """The stretches between white space, as written."""
    return F.array_remove(F.split(null_to_empty(text), f"[{WHITESPACE_CHARS}]"), "")


def extract_terms(text: Column | str) -> Column:
    """The runs of letters and digits in lower case, for comparing texts regardless of case and punctuation."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z lowered; empty if there is none."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """What follows the host up to a ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)
