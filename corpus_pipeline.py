"""Training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, passages that an
earlier document has are cut out, sources are mixed to their target weights, and the texts
that are left become piece ids. Each stage reads what the one before it wrote, so a lost
executor or a restart costs one stage at most.

The result has one row for each time the mix takes a document: its ``doc_id``, ``lang`` and
``source``, and ``pieces``, ``n_pieces`` and ``restored`` as in ``stockpulse.llm.pieces``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import columns, mixing, near_dups, pieces, substrings, toxicity
from stockpulse.session import job_folder
from stockpulse.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the threshold, null and empty texts among them."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = toxicity.score_texts(docs.select(*COLUMNS), toxicity.fit(docs, labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest id of each group; rows without an id all stay, and so do
    all rows of an id that stays, as ids are unique in a sound table."""
    groups = near_dups.near_duplicates(docs, "doc_id")
    copies = groups.where("doc_id > component").select("doc_id")
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has; ``n_chars`` follows."""
    cut = substrings.remove_repeats(docs.select(*COLUMNS), "doc_id")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of training."""
    sized = docs.select(*COLUMNS, columns.count_words(F.col("text")).alias("n_words"))
    return mixing.mix(sized, "doc_id", "source", "n_words").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text."""
    return pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), pieces.load_pieces())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = job_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
