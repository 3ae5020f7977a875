"""Parse raw request fields with built-in expressions, so that all checks run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An account is an optional "0x" followed by exactly 40 hexadecimal digits, in any case.
# Nothing may follow them; "$" would let a final line break pass.
ACCOUNT_PATTERN = r"^(0x)?[0-9a-fA-F]{40}(?![\s\S])"

# Integer text: decimal digits with an optional sign, surrounded by optional white space.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

# A finite decimal number, exponent form allowed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Registration email rule: letters or digits, optionally split by one '.', '_' or '-',
# then '@', a host name and one or more dotted suffixes of at least two letters.
EMAIL_PATTERN = r"^[A-Za-z0-9](?:[._-]?[A-Za-z0-9])*@[A-Za-z0-9-]+(?:\.[A-Za-z]{2,})+(?![\s\S])"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """The 64-bit value of integer text, or null when the text is not an integer or overflows."""
    core = F.regexp_extract(as_col(c), INTEGER_PATTERN, 1)
    return F.when(core != "", core.try_cast("bigint"))


def strip_white(c: Column | str) -> Column:
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_price(c: Column | str) -> Column:
    """A feed price rounded half-up to cents, or null when it is not a finite number that fits."""
    text = strip_white(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(18,2)"))


def is_account(c: Column | str) -> Column:
    return F.coalesce(as_col(c).rlike(ACCOUNT_PATTERN), F.lit(False))


def account_key(c: Column | str) -> Column:
    """Account in the form used for comparisons: lower case without the 0x prefix."""
    return F.regexp_replace(F.lower(as_col(c)), "^0x", "")


def normal_account(c: Column | str) -> Column:
    """Account as stored by the shop: lower case with a 0x prefix."""
    return F.concat(F.lit("0x"), account_key(c))


def fold(c: Column | str) -> Column:
    """Unicode lower-casing used for case-insensitive name and email matches."""
    return F.lower(as_col(c))


def like_term(term: str) -> str:
    """LIKE pattern for 'contains term': '%' and '_' stay wildcards, every other character is literal."""
    escaped = term.replace("\\", "\\\\")
    return f"%{escaped.lower()}%"


def contains_term(c: Column | str, term: str) -> Column:
    """Case-insensitive containment with LIKE wildcards inside the term."""
    return F.lower(as_col(c)).like(like_term(term))
