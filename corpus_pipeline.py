"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes a session, the documents kept so far and the folder of the
tables, and returns a DataFrame. Its result is written and read back before the
next stage starts. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import byte_dedup, mixing, ngram_join, packing, quality
from playlytics.llm.tables import documents, written
from playlytics.sources.tables import read_table


#: Columns that the stages work with; all others travel beside them in a struct, so
#: that their names never meet those of an operator's results.
USED = ("doc_id", "text", "source")


def _apart(docs: DataFrame) -> DataFrame:
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*[c for c in USED if c in docs.columns], F.struct(F.lit(0).alias("no column"), *others).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in USED else F.col("others").getField(c).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. A null text counts as empty."""
    scored = quality.score_quality(_apart(docs), read_table(spark, tables_dir, "labels"), ~quality.held_out())
    return _together(scored.where("predicted = 1"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its
    five-word n-grams, once if it is stored in several rows. Without an id,
    equal texts are one document. Null and empty texts are like no other."""
    grouped = ngram_join.similar_groups(_apart(docs), n=5, percent=80)
    first = F.struct(*ngram_join.document_key("doc_id", "text"))
    return _together(grouped.where(F.col("group") == first).dropDuplicates(["group"]), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus. A character of which a
    cut leaves only a part goes too, and so does a document of which nothing but
    blanks is left. Texts without a cut stay as they are, null ones too."""
    cut = F.size("removed") > 0
    shortened = (
        byte_dedup.remove_repeated_bytes(_apart(docs))
        .withColumn("text", F.when(cut, byte_dedup.kept_text(F.col("text"), F.col("removed"))).otherwise(F.col("text")))
        .where(~cut | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    )
    if "n_chars" in docs.columns:
        size = F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("others.n_chars"))
        shortened = shortened.withColumn("others", F.col("others").withField("n_chars", size))
    return _together(shortened, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their weights. Documents
    without a word are dropped; a null source is a source of its own."""
    mixed = mixing.mix(_apart(docs), mixing.in_turn, key=["doc_id"])
    return _together(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1,024 tokens. A null
    or empty text is its end mark alone."""
    return packing.pack(packing.token_pieces(docs, packing.read_tokenizer(), end_id=2), ["doc_id", "piece"])


STAGES = [
    ("keep good documents", keep_good),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
