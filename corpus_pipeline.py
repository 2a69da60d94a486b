"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored
as Parquet and read again as the next stage's ``docs``. All but the last return the
columns that they were given. Spark reads large files before small ones, so an order
holds in the stored files only; the last stage turns it into a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import toxicity
from shopflow.llm.byte_bpe import encode_documents
from shopflow.llm.jobs import TOXIC_SCORE, curriculum_weights, document_sizes
from shopflow.llm.mixing import apply_mix, mix
from shopflow.llm.near_duplicates import near_duplicates
from shopflow.llm.personal_data import personal_data, redact
from shopflow.llm.tables import keep, read


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under :data:`TOXIC_SCORE` with a model of all labels."""
    known = read(spark, data_dir, "documents", "doc_id", "text")
    model = toxicity.train(known, read(spark, data_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs.

    Of several rows with the same ``doc_id`` the least one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, size=5, percent=80).where("kept").select("doc_id")
    rest = F.struct(*(x for x in docs.columns if x != "doc_id"))
    once = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(rest).alias("rest")).select("doc_id", "rest.*")
    return once.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their personal data replaced by its kind."""
    text = redact(F.col("text"), personal_data(F.col("text")))
    masked = docs.withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in training order; those of sources short of their weight come twice."""
    sizes = document_sizes(docs)
    plan = mix(sizes, curriculum_weights(sizes), share=1.5, least=1.0, most=2.0)
    return apply_mix(docs, plan)


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position``, counted from 0 in the order in which the rows of ``docs`` were stored."""
    stored = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    number = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("bigint")  # wider than five digits from 100,000 files on
    files = stored.groupBy("_file").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(number, "_file")) - F.col("_rows")
    placed = stored.join(F.broadcast(files.select("_file", before.alias("_before"))), "_file")
    return placed.select(*docs.columns, (F.col("_before") + F.col("_row")).alias("position"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, ids, text, position``: byte-level BPE ids, the text that they decode to, and the place in training order."""
    placed = with_position(docs).select(F.struct("doc_id", "position").alias("at"), "text")
    coded = encode_documents(placed, id_column="at")
    return coded.select("at.doc_id", "ids", F.col("decoded").cast("string").alias("text"), "at.position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
