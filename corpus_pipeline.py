"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything the one before it kept.
``run`` writes every stage's result as Parquet in the shared checkpoint folder and reads it
again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.mixing import mix_sources
from starlens.llm.near_duplicates import near_duplicates
from starlens.llm.packing import default_tokenizer, pack_documents
from starlens.llm.repeated_text import without_repeats
from starlens.llm.toxicity import without_toxic
from starlens.session import work_folder


def with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number that no other row has, in the order of ``doc_id`` with null last.

    It is ``doc_id`` itself where every row has one of its own. Otherwise the numbered rows are saved, so
    that a row keeps its number however often it is read.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    folder = work_folder(spark, "numbered")
    (docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(folder))
    return spark.read.parquet(folder)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labels table, does not reject; each row by its own text."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = with_own_ids(spark, docs)
    others = near_duplicates(rows.withColumn("doc_id", F.col("_row"))).where("doc_id <> class_id")
    return rows.join(others.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def whole_characters(kept: Column) -> Column:
    """The text in UTF-8 bytes, without bytes that are only a part of a character."""
    # Such bytes turn into U+FFFD. Those that the text has itself are written as U+0001 and a letter meanwhile.
    text = kept.cast("string")
    for character, written in (("\x01", "\x01a"), ("\ufffd", "\x01b")):
        text = F.replace(text, F.lit(character), F.lit(written))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for character, written in (("\ufffd", "\x01b"), ("\x01", "\x01a")):
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go.

    A character that a cut went through goes too. ``n_chars`` follows the new text.
    """
    rows = with_own_ids(spark, docs)
    left = without_repeats(rows.withColumn("doc_id", F.col("_row"))).where("n_removed > 0").select(
        F.col("doc_id").alias("_row"), whole_characters(F.col("kept")).alias("_left"))
    joined = rows.join(left, "_row", "left").where("_left is null or trim(_left) <> ''")
    changed = {"text": F.coalesce("_left", "text"),
               "n_chars": F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.length("_left"))}
    return joined.select([changed.get(c, F.col(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = with_own_ids(spark, docs)
    copies = mix_sources(rows.withColumn("doc_id", F.col("_row"))).where("copies > 0")
    repeated = (rows.join(copies.select(F.col("doc_id").alias("_row"), "copies"), "_row")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
