"""Input helpers for tokenizers and corpus tables (``<table>.parquet`` files or directories)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))
