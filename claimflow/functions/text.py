"""Text clean-up as Column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming, as in Unicode-aware
# string stripping: ASCII space and controls, the information separators,
# next-line, no-break space and the Unicode space separators.
WHITESPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Yes/no text that reads as "yes" in the claim exports.
YES_WORDS = ("oui", "o", "yes", "y", "true", "1")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def clean_text(c) -> Column:
    """Trimmed, lower-cased category text; NULL stays NULL."""
    return F.lower(strip_ws(c))


def clean_or(c, default: str = "unknown") -> Column:
    """Trimmed, lower-cased text with NULL replaced by ``default``."""
    return F.coalesce(clean_text(c), F.lit(default))


def yes_flag(c, words=YES_WORDS) -> Column:
    """1 when the trimmed, lower-cased text is one of ``words``, else 0 (NULL included)."""
    return F.when(clean_text(c).isin(list(words)), F.lit(1)).otherwise(F.lit(0)).cast("int")
