"""Field splitting, trimming and number parsing for comma-separated play lines.

Raw export lines read ``user,song[,rating]``. The loaders differ in how they
split, trim and read numbers, so each rule is a small expression builder here
and the loaders in ``operators.ingest`` combine them.

Patterns end in ``\\z``: ``$`` would also match before a line break at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a line-oriented trim strips from both ends.
CONTROL_OR_SPACE = "[\\x00-\\x20]"

# A 32-bit integer as written in a field: optional sign, then decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Split on every comma and discard empty fields at the end.

    ``'3,10,'`` gives two fields and ``'1,10,,'`` gives two; an empty line gives
    one empty field, and a line of only commas gives none.
    """
    v = _col(value)
    stripped = F.regexp_replace(v, r",+\z", "")
    return F.when(v.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the line has fewer."""
    return F.get(fields, F.lit(index))


def trim_control(c: Column) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (Spark's ``trim``
    strips only spaces)."""
    return F.regexp_replace(c, rf"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+\z", "")


def parse_int32(c: Column) -> Column:
    """Read a field as a 32-bit integer; null unless it is an optional sign and
    decimal digits within range. No surrounding spaces are accepted."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def is_int32(c: Column) -> Column:
    """True when ``parse_int32`` reads the field; false (never null) otherwise."""
    return F.coalesce(parse_int32(c).isNotNull(), F.lit(False))


def parse_double_lenient(c: Column) -> Column:
    """Read a field as a double the way a JVM number parser does: surrounding
    U+0000-U+0020 ignored, decimal and exponent forms, ``NaN`` and
    ``Infinity`` accepted. Null when it does not read."""
    t = trim_control(c)
    return F.when(F.length(t) > 0, t.try_cast("double"))


def parse_decimal(c: Column) -> Column:
    """Read a decimal number with optional sign, fraction and exponent, or the
    word ``NaN``; surrounding U+0000-U+0020 allowed. Null otherwise."""
    t = trim_control(c)
    return F.when(t.rlike(DECIMAL_PATTERN) | (t == F.lit("NaN")), t.try_cast("double"))


def fail_unless(ok: Column, message: Column) -> Column:
    """A row predicate that is true when ``ok`` holds and otherwise stops the
    job with ``message``. Used in ``where`` so that column pruning can never
    skip the check."""
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(
        F.raise_error(message).cast("boolean")
    )


def line_ref(file_name: Column | str = "file_name", line_no: Column | str = "line_no") -> Column:
    """``file:line`` text used in error messages."""
    return F.concat_ws(":", _col(file_name), _col(line_no).cast("string"))
