"""Write web pages to WARC archives and read archives back in chunks.

A payload of any size travels as rows of a record's identifier and a chunk
number, never as one value. Archives hold long payloads the same way, as WARC
segments: a first record and ``continuation`` records. The reader passes chunks
on as it meets them, each with the size and digest of the payload so far.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.tables import written
from playlytics.llm.warc_source import CHUNK_BYTES, RECORD_END, WarcSource
from playlytics.sources.tables import read_table
from playlytics.workdir import new_run_dir

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload) -> F.Column:
    """SHA-1 in upper-case base 32, as WARC headers write it. Each 40 bits of
    the digest are 8 digits."""
    def digits(k):
        number = F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32)
        return F.translate(F.lpad(number, 8, "0"), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return F.concat(*[digits(k) for k in range(4)])


def write_archives(pages: DataFrame, path: str, date: datetime | None = None, least_bytes: int = 0,
                   chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one record per row of ``page_id, url, payload`` (binary).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a ``response`` and the others are ``revisit`` records that
    refer to it. A null payload is empty and a null url is left out. A null id
    ranks below all others. Rows equal in id and payload give equal records.
    Every task writes one archive, in which each record is compressed by itself.
    """
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), digest(payload).alias("digest"))
    size = F.octet_length("payload")
    seen = written(pages.where(size >= least_bytes).select("page_id", "digest"), "warc-digests")
    last = written(seen.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1"), "warc-last")
    again = seen.join(last, "digest").where("not page_id <=> last").distinct()
    pages = pages.alias("p").join(
        again.alias("a"), F.expr("p.page_id <=> a.page_id and p.digest = a.digest"), "left").select("p.*", "last", F.col("a.digest").isNotNull().alias("again"))

    def urn(page, part=None):
        end = F.lit(">") if part is None else F.concat(F.lit(":"), part, F.lit(">"))
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), end)

    chunks = F.when(F.col("again"), 1).otherwise(F.greatest(F.lit(1), F.ceil(size / chunk_bytes)))
    rows = pages.withColumn("chunks", chunks.cast("int")).withColumn("chunk", F.explode(F.sequence(F.lit(1), "chunks")))
    part = F.substring("payload", (F.col("chunk") - 1) * chunk_bytes + 1, F.lit(chunk_bytes)).cast("string")
    block = F.when(F.col("again"), "").when(F.col("chunk") == 1, F.concat(F.lit(HTTP_HEAD), part)).otherwise(part)
    first, split = F.col("chunk") == 1, F.col("chunks") > 1
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def line(name, value, where=F.lit(True)):
        return F.when(where, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("again"), "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.when(first, urn(F.col("page_id"))).otherwise(urn(F.col("page_id"), F.col("chunk").cast("string")))),
        line("WARC-Date", F.lit(when)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", ""), F.col("url").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Profile", F.lit(SAME_PAYLOAD), F.col("again")),
        line("WARC-Refers-To", urn(F.col("last")), F.col("again")),
        line("WARC-Segment-Number", F.col("chunk").cast("string"), split),
        line("WARC-Segment-Origin-ID", urn(F.col("page_id")), ~first),
        line("WARC-Segment-Total-Length", (size + len(HTTP_HEAD)).cast("string"), split & (F.col("chunk") == F.col("chunks"))),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(RECORD_END),
    )
    pages.sparkSession.dataSource.register(WarcSource)
    records = rows.withColumn("block", block).select(F.concat(head, "block").cast("binary").alias("record"))
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of an archive, or of all archives in a folder, as a table of chunks.

    One row per chunk: ``record_id, record_type, target_uri, refers_to, chunk,
    payload, payload_bytes, payload_digest, is_last``. Chunks are numbered from
    1. Size and digest are those of the payload up to and with this chunk, so
    the last chunk has those of the whole. A segment that does not follow the one
    before it in the same archive has neither. Revisit records have no payload
    and carry the digest they were written with.
    """
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and return per page what its
    record says about the payload."""
    path = new_run_dir(spark, "warc")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    records = written(read_archives(spark, path, with_payload=False).where("is_last").drop("payload"), "warc-records")
    whole = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("bytes")).dropDuplicates(["refers_to"])

    def page(record):
        return F.nullif(F.regexp_extract(record, "^<urn:page:([^:]*):", 1), F.lit("")).cast("long")

    revisits = records.where("record_type = 'revisit'").join(whole, "refers_to").withColumn("payload_bytes", F.col("bytes")).drop("bytes")
    return records.where("record_type = 'response'").unionByName(revisits).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))
