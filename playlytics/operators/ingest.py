"""Loading raw export lines ``(file_name, line_no, value)`` into typed plays.

Export lines read ``user,song[,rating]`` but arrive dirty: headers at the top
(and now and then mid-file), blank lines, padded or quoted fields, words as
ratings, extra fields. The loaders below are the different rule sets a
downstream job may need:

* tuple rules (``parse_plays_trimmed``)  -- fields trimmed, an integer rating
  only when there are exactly three fields;
* table rules (``parse_plays_table``)    -- as tuple rules, but a rating field
  of only spaces is an error;
* strict rules (``parse_plays_strict``)  -- nothing trimmed, any padding is an
  error;
* user ratings (``parse_user_ratings``)  -- text user id and a double rating,
  after dropping header-prefixed and short lines;
* CSV rules (``scan_plays_permissive`` / ``scan_plays_drop_malformed``) --
  Spark's own CSV parser applied to each line, with bad values nulled or the
  line dropped;
* validation (``validate_play_lines``, ``ingest_with_quarantine``) -- every line
  classified, malformed ones set aside instead of failing the load.

The parsing rules that must fail the whole job do so with ``raise_error`` in a
row filter, so a query that reads only some columns still checks every line.
All of it is column expressions over a scan: no Python per row, no shuffle
except where a rule needs a per-file fact (a file's first line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.fields import (
    field,
    fail_unless,
    line_ref,
    parse_double_lenient,
    parse_int32,
    split_fields,
    trim_control,
)
from playlytics.functions.lines import MALFORMED, VALID, is_blank, with_line_status
from playlytics.sources.files import INT_ID_SCHEMA, TEXT_ID_SCHEMA
from playlytics.sources.versioned import publish

LINE_KEY = ["file_name", "line_no"]
HEADER_PREFIX = "userId"


def _error(reason: str) -> F.Column:
    return F.concat(
        F.lit(f"{reason} at "), line_ref(), F.lit(": "), F.substring(F.col("value"), 1, 200)
    )


def drop_header_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Remove every line equal to ``header`` (by default line 1 of the file
    whose name sorts first, found with a scalar subquery). Byte-exact and
    case-sensitive, anywhere in any file; if that first line is a play, its
    copies go too."""
    if header is None:
        found = lines.where(F.col("line_no") == 1).agg(F.min_by("value", "file_name")).scalar()
    else:
        found = F.lit(header)
    return lines.where(F.col("value") != found).select("file_name", "line_no", "value")


def drop_header_prefix(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Remove lines that start with ``prefix`` (case-sensitive)."""
    return lines.where(~F.col("value").startswith(prefix)).select("file_name", "line_no", "value")


def drop_short_lines(lines: DataFrame, min_fields: int = 3) -> DataFrame:
    """Keep lines with at least ``min_fields`` comma-separated fields once empty
    trailing fields are dropped. Fields are not trimmed and quotes mean nothing."""
    return lines.where(F.size(split_fields(F.col("value"))) >= min_fields).select(
        "file_name", "line_no", "value"
    )


def checked_plays(lines: DataFrame, trim: bool, blank_rating_is_error: bool) -> DataFrame:
    """Every line parsed under one of the integer rule sets, with ``ok`` false
    where the rules cannot read it: ``(file_name, line_no, value, user_id,
    song_id, rating, ok)``. The loaders below stop the job on the first line
    that is not ok; this form lets a caller inspect the lines instead."""
    fields = split_fields(F.col("value"))
    n = F.size(fields)
    user_txt, song_txt, rating_raw = field(fields, 0), field(fields, 1), field(fields, 2)
    if trim:
        user_txt, song_txt = trim_control(user_txt), trim_control(song_txt)
    rating_txt = trim_control(rating_raw) if trim else rating_raw
    has_rating = (n == 3) & (F.length(rating_raw if blank_rating_is_error else rating_txt) > 0)
    parsed = lines.select(
        "file_name",
        "line_no",
        "value",
        parse_int32(user_txt).alias("user_id"),
        parse_int32(song_txt).alias("song_id"),
        F.when(has_rating, parse_int32(rating_txt)).alias("rating"),
        has_rating.alias("_has_rating"),
        (n >= 2).alias("_enough"),
    )
    ok = (
        F.col("_enough")
        & F.col("user_id").isNotNull()
        & F.col("song_id").isNotNull()
        & (~F.col("_has_rating") | F.col("rating").isNotNull())
    )
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_has_rating", "_enough")


def _parse_plays(lines: DataFrame, trim: bool, blank_rating_is_error: bool) -> DataFrame:
    checked = checked_plays(lines, trim, blank_rating_is_error)
    return checked.where(fail_unless(F.col("ok"), _error("unparsable play line"))).select(
        "file_name", "line_no", "user_id", "song_id", "rating"
    )


def parse_plays_trimmed(lines: DataFrame) -> DataFrame:
    """Tuple rules: fields trimmed of U+0000-U+0020; ids are 32-bit integers;
    the rating is an integer when there are exactly three fields and the
    trimmed third is non-empty, else null. Any unreadable line fails the job."""
    return _parse_plays(lines, trim=True, blank_rating_is_error=False)


def parse_plays_table(lines: DataFrame) -> DataFrame:
    """Table rules: as ``parse_plays_trimmed``, except that a third field made
    only of spaces is read (and fails) instead of meaning "unrated"."""
    return _parse_plays(lines, trim=True, blank_rating_is_error=True)


def parse_plays_strict(lines: DataFrame) -> DataFrame:
    """Strict rules: nothing is trimmed, so any padded, fractional or lettered
    value, or a line with fewer than two fields, fails the whole job."""
    return _parse_plays(lines, trim=False, blank_rating_is_error=True)


def parse_user_ratings(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """``(file_name, line_no, user_id string, rating double)`` from lines that
    do not start with ``prefix`` and have at least three fields. The user id is
    field 1 exactly as written; the rating is field 3 read as a double (spaces
    around it ignored, exponents, ``NaN`` and ``Infinity`` accepted). A rating
    that does not read fails the whole job."""
    kept = drop_short_lines(drop_header_prefix(lines, prefix))
    fields = split_fields(F.col("value"))
    parsed = kept.select(
        "file_name",
        "line_no",
        "value",
        field(fields, 0).alias("user_id"),
        parse_double_lenient(field(fields, 2)).alias("rating"),
    )
    return parsed.where(
        fail_unless(F.col("rating").isNotNull(), _error("unreadable rating"))
    ).select("file_name", "line_no", "user_id", "rating")


def scan_plays_permissive(lines: DataFrame) -> DataFrame:
    """Each non-blank line read as headerless CSV with text ids: quotes removed,
    a missing or empty field null, a rating that does not read null, fields
    after the third ignored. Uses Spark's CSV parser on the line."""
    parsed = lines.where(~is_blank(F.col("value"))).select(
        "file_name", "line_no", F.from_csv(F.col("value"), TEXT_ID_SCHEMA).alias("p")
    )
    return parsed.select("file_name", "line_no", "p.user_id", "p.song_id", "p.rating")


def scan_plays_drop_malformed(lines: DataFrame) -> DataFrame:
    """Lines read as CSV with a header per file: blank lines are skipped, the
    first other line of each file is skipped whatever it holds, and a line
    with other than three fields or a value that does not read as an integer
    id or a double rating is dropped. Empty fields are null.

    The per-file first line comes from a small aggregate (one row per file)
    removed with an anti-join, which the planner broadcasts when it is small
    and shuffles otherwise; Spark's CSV parser marks malformed lines in a
    corrupt-record column, so the drop never depends on the columns read.
    """
    nonblank = lines.where(~is_blank(F.col("value")))
    firsts = nonblank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    body = nonblank.join(firsts, on=LINE_KEY, how="left_anti")
    schema = INT_ID_SCHEMA + ", _malformed STRING"
    parsed = body.select(
        "file_name",
        "line_no",
        F.from_csv(
            F.col("value"), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}
        ).alias("p"),
    )
    return parsed.where(F.col("p._malformed").isNull()).select(
        "file_name", "line_no", "p.user_id", "p.song_id", "p.rating"
    )


def training_rows(plays: DataFrame) -> DataFrame:
    """Rows a rating model can learn from: both ids and a numeric rating,
    narrowed to single precision. Repeated rows each count."""
    return plays.where(
        F.col("user_id").isNotNull()
        & F.col("song_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    ).select("user_id", "song_id", F.col("rating").cast("float").alias("rating"))


def validate_play_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` (blank, header, valid, malformed) and,
    for valid lines, the parsed ``user_id``, ``song_id`` and ``rating``. An
    unrated play may leave out its third field."""
    return with_line_status(lines.select("file_name", "line_no", "value"), least_fields=2).select(
        "file_name", "line_no", "status", "user_id", "song_id", "rating"
    )


#: What ``classified_lines`` gives; named so that an export without any play or
#: malformed line can be read back too.
CLASSIFIED_SCHEMA = ("file_name STRING, line_no INT, user_id INT, song_id INT, rating DOUBLE, "
                     "value STRING, status STRING")


def classified_lines(lines: DataFrame, least_fields: int = 3) -> DataFrame:
    """Valid and malformed lines with what each needs downstream: the typed
    play for a valid line, the raw value for a malformed one. Headers and
    blank lines are dropped."""
    c = with_line_status(lines.select("file_name", "line_no", "value"), least_fields=least_fields)
    return c.where(F.col("status").isin(VALID, MALFORMED)).select(
        "file_name",
        "line_no",
        "status",
        "user_id",
        "song_id",
        "rating",
        F.when(F.col("status") == MALFORMED, F.col("value")).alias("value"),
    )


def valid_plays(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == VALID).select(
        "file_name", "line_no", "user_id", "song_id", "rating"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == MALFORMED).select("file_name", "line_no", "value")


def ingest_with_quarantine(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Classify ``lines`` once and publish valid plays and malformed lines as
    one new version of the table at ``out_dir``, partitioned by status; a rerun
    publishes a newer version that replaces the earlier output. An unrated play
    may leave out its third field. Returns
    ``(plays, quarantine)`` read back from the published version."""
    spark = lines.sparkSession
    path = publish(classified_lines(lines, least_fields=2), out_dir, partition_by=["status"])
    written = spark.read.schema(CLASSIFIED_SCHEMA).parquet(path)
    return valid_plays(written), quarantined_lines(written)


def play_file_quality_report(lines: DataFrame) -> DataFrame:
    """One row per landed file: when it landed, its line counts by status,
    how many valid lines carry a rating, and how many calendar days (UTC)
    after its folder date it landed."""
    c = with_line_status(lines.select("file_name", "landed_at", "value"))
    status = F.col("status")

    def count_of(s: str) -> F.Column:
        return F.count(F.when(status == s, F.lit(1)))

    folder_date = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
    landed_date = F.to_date(F.to_utc_timestamp(F.col("landed_at"), F.current_timezone()))
    return (
        c.groupBy("file_name")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            count_of("header").alias("header_lines"),
            count_of("blank").alias("blank_lines"),
            count_of(VALID).alias("valid_lines"),
            count_of(MALFORMED).alias("malformed_lines"),
            F.count(F.when((status == VALID) & F.col("rating").isNotNull(), F.lit(1))).alias(
                "rated_lines"
            ),
        )
        .withColumn("days_late", F.datediff(landed_date, folder_date).cast("int"))
    )


def late_landing_report(lines: DataFrame) -> DataFrame:
    """Per export day (the folder date): ``files`` and ``lines`` landed for it,
    how many of those landed on a later calendar day (``late_files``,
    ``late_lines``), and the largest delay in days. Built on the per-file
    report, so it is one aggregation over files after one over lines."""
    per_file = play_file_quality_report(lines).select(
        F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)).alias("export_date"),
        "lines",
        "days_late",
    )
    late = F.col("days_late") > 0
    return per_file.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(late, F.lit(1))).alias("late_files"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(late, F.col("lines")).otherwise(F.lit(0))).alias("late_lines"),
        F.max("days_late").alias("max_days_late"),
    )


def daily_play_summary(lines: DataFrame) -> DataFrame:
    """Per export day (the folder date of the landed file), from its valid
    lines: ``plays``, ``rated_plays``, ``mean_rating`` (NaN ratings make it
    NaN), and distinct ``listeners`` and ``songs``. Distinct counts are
    two-phase aggregates keyed by (day, id), so a busy day is spread over
    many tasks."""
    typed = with_line_status(lines.select("file_name", "line_no", "value"))
    plays = typed.where(F.col("status") == VALID).select(
        F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)).alias("export_date"),
        "user_id",
        "song_id",
        "rating",
    )
    return plays.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("rating").alias("rated_plays"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
