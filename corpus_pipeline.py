"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
has kept and the folder of source tables. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import quality_classifier
from spokehouse.llm.decontamination import find_items
from spokehouse.llm.line_dedup import REMOVED, remove_repeated_passages
from spokehouse.llm.queries import GOOD, pack_documents
from spokehouse.llm.shared_files import new_folder
from spokehouse.llm.simhash import near_duplicates
from spokehouse.llm.skew import row_hash

# A column for the time of a stage. Columns of this name that documents have themselves don't come to harm.
ROW = "_row_of_stage"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as poor, learning from all labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    statistics = quality_classifier.describe(F.col("text"))
    model = quality_classifier.fit(docs.select("doc_id", statistics.alias("statistics")).join(labels, "doc_id"))
    return docs.where(quality_classifier.score(model, statistics) >= GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing but white space is left go.

    ``n_chars``, if there is such a column, follows the text.
    """
    cut = remove_repeated_passages(docs)
    shorter = F.col(REMOVED) > 0
    cut = cut.where(~shorter | (F.btrim("text", F.lit(" \t\n\v\f\r")) != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(shorter, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def _marked(docs: DataFrame) -> DataFrame:
    """Documents, whole in ``doc``, with an identity that is never NULL. Only rows with the same id and text share it."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text", row_hash(F.col("doc_id"), F.col("text")).alias(ROW))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one document of each group of near copies, the one with the smallest id.

    A document without an id stays if none of its near copies has one. Documents that share an id but aren't near
    copies all stay. Of rows that repeat id and text one stays, the smallest by its other columns.
    """
    marked = _marked(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = near_duplicates(marked.select(place.alias("place"), "text"), key="place")
    firsts = groups.where(F.col("place")[ROW] == F.col("component_id")[ROW]).select(F.col("place")[ROW].alias(ROW))
    order = F.struct(*(F.col(f"doc.{f.name}").cast("string") for f in docs.schema.fields if f.name != "text"))
    return marked.join(firsts, ROW, "left_semi").groupBy(ROW).agg(F.min_by("doc", order).alias("doc")).select("doc.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whether or not they have an id of their own."""
    marked = _marked(docs)
    found = find_items(marked, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=ROW)
    return marked.join(found.where("n_hit > 0").select(ROW), ROW, "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of equal length; one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the shared folder and read again."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
