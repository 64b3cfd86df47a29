"""SQL string expressions for ticker symbols, comma-separated lists and labels."""

from __future__ import annotations

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a valid ticker. Nearly all inputs already match, so it is checked before normalizing.
_TICKER_PATTERN = r"r'^[A-Z]{1,5}\z'"

# The vendor's placeholder for an unknown sector or industry.
UNKNOWN_LABEL = "Unknown"


def strip(text: str) -> str:
    """Trim surrounding whitespace. Most values have none, and checking first is cheaper than trimming."""
    return rf"IF({text} RLIKE r'\p{{IsWhite_Space}}', btrim({text}, '{WHITE_SPACE}'), {text})"


def normalize_ticker(text: str) -> str:
    """Normalize a ticker to its stored form: trimmed and uppercase."""
    return f"IF({text} RLIKE {_TICKER_PATTERN}, {text}, upper({strip(text)}))"


def is_ticker(text: str) -> str:
    """Check whether the normalized text consists of one to five letters A-Z."""
    return f"({text} RLIKE {_TICKER_PATTERN} OR upper({strip(text)}) RLIKE {_TICKER_PATTERN})"


def split_comma_list(text: str) -> str:
    """Split a comma-separated string into trimmed items, keeping blanks and duplicates."""
    return f"transform(split({text}, ','), item -> {strip('item')})"


def is_known_label(label: str) -> str:
    """Check that a sector or industry label is not null, empty or ``UNKNOWN_LABEL``."""
    return f"({label} NOT IN ('', '{UNKNOWN_LABEL}'))"


def deterministic_uuid(seed: str) -> str:
    """Derive a UUID in version 4 format from the seed string, so task retries produce the same value."""
    return (
        f"regexp_replace(sha2({seed}, 256), '^(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', "
        "'$1-$2-4$3-a$4-$5')"
    )
