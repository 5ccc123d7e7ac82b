"""From raw documents to packed training sequences.

Every stage takes the documents that its predecessor left and is written before
the next one reads it, so a lost executor never sets the run back by more than
one stage. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.graph import by_id
from shortfall.llm.jaccard_join import near_duplicates
from shortfall.llm.line_quality import fit, keep_content
from shortfall.llm.packing import pack_documents
from shortfall.llm.secret_scan import redact
from shortfall.llm.suffix_dedup import cut_repeats
from shortfall.session import stage_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the documents' length column, if there is one, in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly content; short and repetitive ones go."""
    return keep_content(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates; of repeated rows, one. Rows without an id stay."""
    kept = stage_table(near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "kept")
    rows = lambda test: by_id(docs, kept.where(test).select("doc_id"), "doc_id", "left_semi")
    # only texts of repeated rows are shuffled
    return rows("rows = 1").union(rows("rows > 1").dropDuplicates(["doc_id"])).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur again."""
    return _measured(cut_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    return _measured(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; ``labels`` in the same folder teach what good documents look like."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
