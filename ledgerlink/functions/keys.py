"""Key and number expressions: zero-padded account keys, key validation and
deterministic pseudo-random integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account keys are 24 decimal digits, zero-padded.
KEY_WIDTH = 24
# Card amounts are drawn from 0..4999.
AMOUNT_BOUND = 5000


def format_key(value: Column | str, width: int = KEY_WIDTH) -> Column:
    """Zero-pad a non-negative integer to ``width`` characters; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.lpad(col.cast("string"), width, "0")


def is_valid_key(value: Column | str, width: int = KEY_WIDTH) -> Column:
    """True when the key is exactly ``width`` ASCII digits (no spaces or other
    characters); false for null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce((F.length(col) == width) & col.rlike(f"^[0-9]{{{width}}}$"), F.lit(False))


def is_valid_amount(value: Column | str, lo: int = 0, hi: int = AMOUNT_BOUND - 1) -> Column:
    """True when the amount is not null and lies in ``lo..hi``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(col.between(lo, hi), F.lit(False))


def hash32(*parts: Column | str) -> Column:
    """First 32 bits of the MD5 of the parts joined with ``:``, as a BIGINT.

    Stable across runs, retries and partitionings, and reproducible in any SQL
    engine with ``md5``.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    text = F.concat_ws(":", *cols)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def random_int(bound: int, *parts: Column | str) -> Column:
    """A uniform-looking integer in ``[0, bound)`` derived from ``hash32(parts)``."""
    return (hash32(*parts) % bound).cast("int")


# Characters with the Unicode property White_Space, and the hyphen.
_SPACES_AND_HYPHENS = "[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}-]"


def repaired_key(key: str = "iban") -> Column:
    """``key`` without white space and hyphens, padded with zeros to 24 digits; null when
    anything but 1 to 24 ASCII digits remains."""
    digits = F.regexp_replace(key, _SPACES_AND_HYPHENS, "")
    return F.when(digits.rlike(r"\A[0-9]{1,24}\z"), F.lpad(digits, 24, "0"))
