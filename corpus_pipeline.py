"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages but the last preserve the input schema, including any extra columns. Empty input
produces empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import read_corpus
from tickloom.llm.decontamination import decontaminate
from tickloom.llm.mixing import mix_corpus
from tickloom.llm.quality import filter_quality
from tickloom.llm.queries import (
    MIX_CONFIG,
    train_quality_model,
    write_and_summarise_tokens,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a rule-based quality model on ``labels`` and drop rows that score below 0.3.

    Scores depend only on the text (null is treated as empty), so duplicates get the same result.
    """
    return filter_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping each group's lowest id, nulls last.

    Exact duplicates fall into the same group. All null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a ``benchmark`` item, or a shorter item in full.

    Null and empty texts are never contaminated. Rows that share an id are checked independently.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target sizes, emitting each row at most twice with its original id.

    A null source is treated as a separate source. Rows with no words are dropped.
    """
    return mix_corpus(docs, MIX_CONFIG)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to a token store and read back offsets and checksums.

    Null ids sort last. A null or empty text is encoded as just the end-of-document token.
    """
    return write_and_summarise_tokens(docs, output)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_id_output", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing to Parquet between stages.

    The token store is written to the new directory ``output``, by default under the shared one.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = PIPELINE_STAGES
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, output)
