"""Parsers for raw values. Invalid input yields null and never fails a job.

The functions take and return SQL strings, so DataFrames and catalog views share one definition. Spark's casts are too
permissive ('2024' is a valid date, '1e3' a valid number), so strings are validated against a regex before casting.
"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NOT_YEAR_ZERO = "(?!0000)"
_TIME_PATTERN = "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
_NUMBER_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *{pattern} *\z'"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN {_matches_pattern(text, pattern)} THEN try_cast({text} AS {data_type}) END"


def read_date(text: str) -> str:
    """Parse a valid YYYY-MM-DD date, ignoring leading and trailing spaces."""
    return _cast_if_matches(text, _NOT_YEAR_ZERO + _DATE_PATTERN, "date")


def find_date(text: str) -> str:
    """Parse the first YYYY-MM-DD substring in free text; null if it is not a valid date."""
    return read_date(f"regexp_extract({text}, '{_DATE_PATTERN}', 0)")


def read_time(text: str) -> str:
    """Parse a timestamp_ntz from a date (midnight), or a date, a space or T, and HH:MM:SS with up to six decimals."""
    return _cast_if_matches(
        text, f"{_NOT_YEAR_ZERO}{_DATE_PATTERN}(?:{_TIME_PATTERN})?", "timestamp_ntz"
    )


def is_number(text: str) -> str:
    """Check whether the text is an optional sign followed by digits of any length with at most one decimal point."""
    return _matches_pattern(text, _NUMBER_PATTERN)


def read_cents(text: str, digits: int = 18) -> str:
    """Parse a decimal rounded to two places (half away from zero); null if its precision exceeds ``digits``."""
    return _cast_if_matches(text, _NUMBER_PATTERN, f"decimal({digits},2)")


def read_fraction(text: str) -> str:
    """Parse a finite double. Adding zero normalizes negative zero."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {is_number(text)} AND abs({value}) < double('infinity') THEN {value} + 0D END"


def strip_currency(text: str) -> str:
    """Strip currency formatting, keeping only digits, decimal points and minus signs."""
    return f"regexp_replace({text}, '[^0-9.-]', '')"


def whole_units(number: str) -> str:
    """Round a double to decimal(38,0), half away from zero; null if it is not finite or overflows.

    Spark casts a double to a decimal via a string. Nearly all quantities are integers and skip that conversion.
    """
    return f"""CASE
        WHEN abs({number}) >= 1E15 THEN try_cast({_shortest_round_trip_string(number)} AS decimal(38,0))
        WHEN {number} = rint({number}) THEN cast(cast({number} AS bigint) AS decimal(38,0))
        ELSE try_cast({number} AS decimal(38,0)) END"""


def _shortest_round_trip_string(number: str) -> str:
    """Format a double with the fewest significant digits (15 to 17) that round-trip.

    Beyond 15 digits the JVM may emit spurious digits (2e23 as 1.9999999999999998E23), so shorter formats are tried first.
    It also rounds from its own decimal string, so a trailing 5 that was rounded up is dropped to avoid double rounding.
    """
    str_15, str_16, str_17 = [
        f"format_string('%.{decimals}e', {number})" for decimals in (14, 15, 16)
    ]
    was_rounded_up = (
        f"try_cast(abs({number}) AS bigint) < abs(try_cast({str_17} AS decimal(38,0)))"
    )
    str_16 = f"if({was_rounded_up} AND {str_17} LIKE '%5e%', replace({str_17}, '5e', 'e'), {str_16})"
    when_clauses = " ".join(
        f"WHEN try_cast({text} AS double) = {number} THEN {text}"
        for text in (str_15, str_16)
    )
    return f"CASE {when_clauses} ELSE {str_17} END"


def whole_cents(number: str) -> str:
    """A double rounded to decimal(18,2) as it is spelled (1.005 gives 1.01); null if it is not finite or too large.

    A price that is already a whole number of cents is converted by arithmetic, without being printed.
    """
    cents = f"rint({number} * 100)"
    return f"""CASE
        WHEN abs({number}) < 1E12 AND {cents} / 100 = {number}
        THEN cast(cast({cents} AS bigint) AS decimal(15,0)) * 0.01BD
        ELSE try_cast({number} AS decimal(18,2)) END"""
