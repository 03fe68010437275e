"""From crawled documents to packed training sequences, as a chain of stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written
as Parquet and read back as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm import mixing, near_duplicates, packing, resampling, toxicity
from trialworks.llm.pretokens import read_vocabulary
from trialworks.llm.tables import DOCUMENT_COLUMNS, saved
from trialworks.sources.tables import read_table

# Words in a row that near-duplicate documents are compared by.
SHINGLE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    scored = toxicity.score_toxicity(docs.select(*DOCUMENT_COLUMNS), read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("toxicity") < toxicity.TOXIC_FROM).drop("toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that importance resampling towards good ones does not draw."""
    drawn = resampling.resample(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, drawn.where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    left = _without(docs, near_duplicates.near_duplicates(docs, length=SHINGLE_WORDS).where(~F.col("kept")))
    # Rows that share an id are one document; rows without one cannot be told to be copies.
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents until the sources stand in their target proportions."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises documents and packs them into training sequences."""
    return packing.pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
