"""Fingerprints of whole texts that show how much of one text another holds.

A threshold-scaled sketch: of all hashes of word n-grams, every one below a
fixed fraction of the range is kept. The sketch grows with the text, so a short
text can be found inside a very long one, and the sketch of joined texts is the
union of their sketches. Short texts have few such hashes, so their next ones are
kept apart from the sketch. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from playlytics.llm.tables import words

#: The greatest hash; they have 63 bits.
ALL = 2**63 - 1


def sketch(text, n: int = 5, keep_bits: int = 2, least: int = 64) -> F.Column:
    """``struct<grams, low, few, upto>`` of a text column.

    ``low`` has the sorted hashes of the distinct ``n``-grams of words below one in
    ``2 ** keep_bits`` of the range. If they are fewer than ``least``, ``few`` has the
    next ones, so that a text with no more n-grams than that is held whole. All
    hashes up to ``upto`` are in one of both. ``grams`` counts the different n-grams.

    A text of fewer than ``n`` words is one n-gram. Null, empty and blank texts have
    none. Equal texts have equal sketches.
    """
    limit = 1 << (63 - keep_bits)

    def hashes(w):
        last = F.greatest(F.size(w) - n, F.lit(0))
        grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + k) for k in range(n)]), 1))
        return F.when(F.size(w) > 0, F.sort_array(F.array_distinct(grams))).otherwise(F.array().cast("array<bigint>"))

    def counted(h):
        return F.struct(h.alias("all"), F.size(F.filter(h, lambda x: x < limit)).alias("n"))

    def split(c):
        few = F.slice(c["all"], c["n"] + 1, F.greatest(least - c["n"], F.lit(0)))
        return F.struct(F.size(c["all"]).alias("grams"), F.slice(c["all"], F.lit(1), c["n"]).alias("low"), few.alias("few"))

    def limited(s):
        whole = F.size(s["low"]) + F.size(s["few"]) == s["grams"]
        upto = F.when(whole, F.lit(ALL)).otherwise(F.coalesce(F.array_max(s["few"]), F.lit(limit - 1)))
        return F.struct(s["grams"].alias("grams"), s["low"].alias("low"), s["few"].alias("few"), upto.alias("upto"))

    return _in_steps(words(text), hashes, counted, split, limited)


def _in_steps(value: F.Column, *steps) -> F.Column:
    """Apply functions one after another. Each result is bound to a variable, so that
    it is computed once however often the next step refers to it."""
    held = F.array(value)
    for step in steps:
        held = F.transform(held, step)
    return held[0]


def kept(s) -> F.Column:
    """All hashes of a sketch, in order."""
    return F.concat(s["low"], s["few"])


def containment(a, b) -> F.Column:
    """About which share of the text with fewer n-grams is also in the other, from 0
    to 1. Two texts without words are alike, one of them and another text are not."""
    def limited(p):
        return F.struct(p["a"].alias("a"), p["b"].alias("b"), F.least(p["a"]["upto"], p["b"]["upto"]).alias("upto"))

    def comparable(p):
        return F.struct(*[F.filter(kept(p[name]), lambda x: x <= p["upto"]).alias(name) for name in ("a", "b")],
                        ((p["a"]["grams"] == 0) & (p["b"]["grams"] == 0)).alias("empty"))

    def share(p):
        smaller = F.least(F.size(p["a"]), F.size(p["b"]))
        return F.when(smaller > 0, F.size(F.array_intersect(p["a"], p["b"])) / smaller).otherwise(p["empty"].cast("double"))

    return _in_steps(F.struct(a.alias("a"), b.alias("b")), limited, comparable, share)


def as_text(s) -> F.Column:
    return F.array_join(F.transform(kept(s), lambda x: F.lower(F.hex(x))), " ")
