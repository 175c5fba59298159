"""Text expressions used by staging, checks and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_part(col: Column | str) -> Column:
    """A name part with space characters stripped from both ends; NULL when nothing is left."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def full_name(*parts: Column | str) -> Column:
    """Join the stripped, non-empty parts with one space; '' when every part is missing.

    Inner spacing, case and Unicode form are kept as they are.
    """
    return F.concat_ws(" ", *[clean_part(p) for p in parts])


# White-space characters: ASCII space and controls \t \n \v \f \r, the information
# separators 1C-1F, and the Unicode spaces (NEL, no-break space, Ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space).
WHITE_SPACE_CLASS = r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or white-space-only text (Unicode white space included)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.rlike(f"[^{WHITE_SPACE_CLASS}]")


def like_ci(col: Column | str, pattern: str) -> Column:
    """LIKE pattern match that ignores case by lower-casing both sides; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).like(pattern.lower()), F.lit(False))


def split_field(col: Column | str, delimiter: str, index: int) -> Column:
    """1-based field of a delimited text; '' when the field does not exist."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(delimiter), F.lit(index))
