"""Text predicates and keys.

The case-management database compares text with a case-insensitive collation that also ignores
trailing spaces; R comparisons are exact. Both behaviours are needed, so both are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the source system puts in the description of dummy records.
TEST_MARKER = "###TEST###"
# LIKE patterns for test records: anywhere in the text, and the variant with a literal trailing '$'
# that the inspection count uses.
TEST_PATTERN = "%###TEST###%"
TEST_PATTERN_DOLLAR_SUFFIX = "%###TEST###$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ci(c: Column | str, text: str) -> Column:
    """Database-style equality: case ignored, trailing spaces ignored, leading ones kept."""
    return F.lower(F.rtrim(_col(c))) == F.lit(text.rstrip(" ").lower())


def equals_text(c: Column | str, text: str, case_sensitive: bool = False) -> Column:
    """Database-style equality by default; exact equality with ``case_sensitive=True``."""
    return (_col(c) == F.lit(text)) if case_sensitive else equals_ci(c, text)


def not_test_record(descr: Column | str, pattern: str = TEST_PATTERN) -> Column:
    """``descr NOT LIKE pattern`` with the database's case-insensitive match.

    A NULL description yields NULL, so ``where`` drops the row, as the database does.
    """
    return ~_col(descr).ilike(pattern)


def matches_any(c: Column | str, fragments: list[str]) -> Column:
    """True when the text contains any fragment, case ignored; False for NULL text."""
    lowered = F.lower(_col(c))
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | F.coalesce(lowered.contains(frag.lower()), F.lit(False))
    return cond


def collapse_blanks(c: Column | str, blanks: str = r"[ \t]") -> Column:
    """Trim the given blank characters at both ends and collapse inner runs to one space."""
    trimmed = F.regexp_replace(_col(c), rf"^{blanks}+|{blanks}+$", "")
    return F.regexp_replace(trimmed, rf"{blanks}+", " ")


def canonical_label(c: Column | str) -> Column:
    """Upper-cased text with spaces and tabs trimmed and inner runs collapsed."""
    return F.upper(collapse_blanks(c))


def address_key(c: Column | str) -> Column:
    """Address key for repeat properties: white space normalised, upper-cased."""
    return F.upper(collapse_blanks(c, r"\s"))
