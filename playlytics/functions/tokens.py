"""Word splitting for free text.

Lines split on the space character U+0020 only: tabs and no-break spaces belong
to words. Trailing spaces give no token, while leading and doubled spaces give
empty tokens (``'a  b'`` gives ``'a', '', 'b'``). An empty line gives one empty
token and a line of only spaces gives none. Case, punctuation and bytes are
kept as they are, with no Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tokens(value: Column) -> Column:
    """False for lines made only of spaces, which carry no token."""
    return ~value.rlike(r"^ +\z")


def token_array(value: Column) -> Column:
    """The tokens of one line as an array, in order."""
    return F.split(F.rtrim(value), " ", -1)
