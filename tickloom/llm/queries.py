"""Predefined corpus jobs. Each takes a SparkSession and a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from tickloom.llm.corpus import read_corpus, sanitize_utf8, tokenizer_file
from tickloom.llm.decontamination import detect_contamination
from tickloom.llm.embedding_dedup import embedding_groups
from tickloom.llm.html_extraction import extract_main_text, train_extractor
from tickloom.llm.mixing import MixConfig, compute_allocation
from tickloom.llm.quality import MIN_SCORE, score_quality, train_quality
from tickloom.llm.rule_ensemble import RuleEnsemble
from tickloom.llm.sharding import write_shards
from tickloom.llm.simhash import simhash_groups
from tickloom.llm.suffix_dedup import deduplicate_substrings
from tickloom.llm.token_counts import count_tokens, make_section
from tickloom.llm.token_store import write_tokens
from tickloom.session import resolve_output_folder

MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SHARD_BYTES = 16 << 20
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        "url",
        extract_main_text("html", train_extractor(pages)).alias("text"),
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model(docs, data_dir))
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    groups = simhash_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.95, keeping the lowest id per group."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarise the result per document."""
    return deduplicate_substrings(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for source weights 5, 2, 1, ... at 150% of corpus size."""
    return compute_allocation(
        read_corpus(spark, data_dir, "documents"), MIX_CONFIG
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and in its first sentence, body and last line."""
    text = sanitize_utf8("text")
    lead_end = length(regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\s*+", 0))
    body_end = length(text) - length(substring_index(text, "\n", -1))
    body_end = when(body_end > 0, greatest(body_end, lead_end)).otherwise(length(text))
    spans = {
        "lead": (lit(0), lead_end),
        "body": (lead_end, body_end),
        "last_line": (body_end, length(text)),
    }
    sections = array(*(make_section(name, *span) for name, span in spans.items()))
    vocabulary = tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), "text", sections, vocabulary
    )
    tokens_by_section = map_from_arrays("sections.name", "sections.tokens")
    section_cols = [
        tokens_by_section[name].cast("long").alias(f"{name}_tokens") for name in spans
    ]
    return counts.select("doc_id", "n_tokens", *section_cols, "n_crossing")


def token_id_output(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids and read back each document's offset and checksum."""
    return write_and_summarise_tokens(read_corpus(spark, data_dir, "documents"), output)


def document_sharding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and return their shard assignments."""
    docs = read_corpus(spark, data_dir, "documents")
    sharded_df = write_shards(docs, resolve_output_folder(spark, output), SHARD_BYTES)
    return sharded_df.select("row.doc_id", "shard", "depth", "n_bytes")


JOBS = (
    html_extraction,
    quality_classifier,
    simhash_near_dedup,
    embedding_near_dedup,
    suffix_array_dedup,
    benchmark_decontamination,
    source_mixing,
    token_counts,
    token_id_output,
    document_sharding,
)


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality model on ``docs`` with labels from ``data_dir``, holding out 20%."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return train_quality(docs, labels.where(~_is_held_out()))


def write_and_summarise_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store; read back their ``start``, ``n_tokens`` and checksum."""
    tokenizer = tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    store = write_tokens(
        docs, resolve_output_folder(docs.sparkSession, output), tokenizer, END_ID
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
