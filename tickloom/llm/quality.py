"""An interpretable, rule-based quality classifier over document-level text statistics.

The rules are fitted on a bounded sample of the labelled documents (see ``rule_ensemble``). Scoring
is a single column expression, so it needs no shuffle or Python UDF, and computes only the
statistics that the rules use. All features are derived from the text.

Null text is scored as an empty string, whose statistics are all 0. Rows are scored independently,
so ids may be null or duplicated. Labels with a null id or value are ignored, and multiple labels
for the same id are averaged. If there are no labels, every score is 0.5.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from tickloom.functions.evaluation import evaluate_once
from tickloom.llm.rows import hash_sample
from tickloom.llm.rule_ensemble import RuleEnsemble, fit_rules

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3

_SEGMENT_WORDS = 50


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_rows`` documents labelled 1 (good) or 0 (bad)."""
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    mean_labels = (
        labels.groupBy(col(id_col).alias("id"))
        .agg(avg(label_col).alias("label"))
        .dropna()
    )
    sampled_labels = hash_sample(
        mean_labels.join(texts.select("id").distinct(), "id"), max_rows
    )
    feature_names = list(_statistics())
    features_df = _with_statistics(
        texts.join(broadcast(sampled_labels), "id"), "text", feature_names
    )
    features_df = features_df.select("row.id", "row.label", "statistics.*").distinct()
    sample = (
        features_df.orderBy(xxhash64(*features_df.columns)).limit(max_rows).toArrow()
    )
    return fit_rules(
        {name: sample[name].to_numpy() for name in feature_names},
        sample["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the predicted probability of a good label."""
    features_df = _with_statistics(
        docs.select(id_col, text_col), text_col, model.features
    )
    score = model.probability(col("statistics"))
    return features_df.select(col("row")[id_col].alias(id_col), score.alias("score"))


def filter_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return rows that score at least ``min_score``, preserving all columns and duplicates."""
    features_df = _with_statistics(docs, text_col, model.features)
    return features_df.where(model.probability(col("statistics")) >= min_score).select(
        "row.*"
    )


def _with_statistics(
    docs: DataFrame, text_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Pack each row into a ``row`` struct and add the requested features as ``statistics``."""
    df = docs.select(
        struct("*").alias("row"), coalesce(text_col, lit("")).alias("text")
    )
    df = df.withColumn("words", regexp_extract_all("text", lit(r"\S+"), 0))
    feature_exprs = _statistics()
    feature_cols = [
        feature_exprs[name].cast("double").alias(name) for name in feature_names
    ]
    return df.select("row", evaluate_once(struct(*feature_cols)).alias("statistics"))


def _statistics() -> dict[str, Column]:
    """Build feature expressions over ``text`` and ``words`` for any space-delimited language."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_chars(char_class: str) -> Column:
        return n_chars - length(regexp_replace("text", f"{char_class}+", ""))

    n_chars = length("text")
    lines = array_remove(split("text", "\n"), "")
    n_words, n_lines = size("words"), size(lines)
    # Count distinct words per segment; a whole-text count makes long documents look repetitive.
    n_distinct_words = aggregate(
        sequence(lit(1), n_words + 1, lit(_SEGMENT_WORDS)),
        lit(0),
        lambda acc, start: acc
        + size(array_distinct(F.slice("words", start, _SEGMENT_WORDS))),
    )
    return {
        "words": n_words,
        "word_length": safe_ratio(n_chars, n_words),
        "line_words": safe_ratio(n_words, n_lines),
        "distinct_words": safe_ratio(n_distinct_words, n_words),
        "distinct_lines": safe_ratio(size(array_distinct(lines)), n_lines),
        "capitals": safe_ratio(count_chars(r"\p{Lu}"), n_chars),
        "digits": safe_ratio(count_chars(r"\p{N}"), n_chars),
        "punctuation": safe_ratio(count_chars("[.,;:!?]"), n_chars),
        "symbols": safe_ratio(count_chars(r"[^\p{L}\s.,;:!?\p{N}]"), n_chars),
    }
