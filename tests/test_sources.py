"""Readers for landed files and versioned tables."""

from __future__ import annotations

import math
import os

from playlytics.sources import versioned


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


# Made-up export lines with the usual dirt: padding, words as ratings, extra fields.
EXPORT = "\n".join([
    "userId,songId,rating", "1,10,5", "2,10", "3,10,", "4,10, ", " 5 , 10 , 4 ", "6,10,4.5",
    "7,10,3,x", "8,10,3,", "9,10,abc", "u10,s1,2", ",10,2", "12", "", "13,10,NaN",
    "3000000000,10,1",
]) + "\n"


def test_versioned_table_replaces_on_publish(spark, scratch):
    table = os.path.join(scratch, "table")
    assert versioned.read_current(spark, table) is None
    versioned.publish(spark.createDataFrame([(1,), (2,)], "x int"), table)
    versioned.publish(spark.createDataFrame([(3,)], "x int"), table)
    assert [r.x for r in versioned.read_current(spark, table).collect()] == [3]
    # A version written but never committed is invisible.
    versioned.write_version(spark.createDataFrame([(9,)], "x int"), table, versioned.new_version())
    assert [r.x for r in versioned.read_current(spark, table).collect()] == [3]
