"""The one tokenizer rule shared by indexing and every query.

A maximal run of ASCII letters and digits is one token, the pair CR LF is one
token, and every other code point (space, punctuation, each CJK character,
emoji, combining mark, zero-width space) is a token of its own. There is no
case folding, trimming or normalization, so the tokens of a field concatenate
back to the field exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token rule: ASCII alphanumeric runs, CR LF, or any single code point.
TOKEN_PATTERN = r"(?s)[A-Za-z0-9]+|\r\n|."

# Search keys split into literals on runs of ASCII space, tab, CR and LF.
LITERAL_SEPARATOR = r"[ \t\r\n]+"

_TOKEN_RE = re.compile(TOKEN_PATTERN)
_SEPARATOR_RE = re.compile(LITERAL_SEPARATOR)


def tokens(text: Column) -> Column:
    """Array of the tokens of a string column, in order (empty for "")."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def literals(key: Column) -> Column:
    """Array of the literals of a search key: its non-empty pieces between
    runs of ASCII white space."""
    return F.filter(F.split(key, LITERAL_SEPARATOR), lambda s: s != F.lit(""))


def py_tokens(text: str) -> list[str]:
    """The same rule on a Python string, for query parameters given on the
    driver (used only to add scan filters; matching itself runs in Spark)."""
    return _TOKEN_RE.findall(text)


def py_literals(key: str) -> list[str]:
    """The same literal split as :func:`literals`, for driver-side parameters."""
    return [p for p in _SEPARATOR_RE.split(key) if p]
