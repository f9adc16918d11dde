"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's output.

Every stage passes extra columns through, processes texts without truncation, and returns empty output for empty input.
Duplicate rows are kept or dropped together, except in deduplication and mixing, which treat them as a single row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from meterbook.llm.credentials import redact_secrets
from meterbook.llm.decontamination import drop_contaminated
from meterbook.llm.frames import materialize, unique_column_name
from meterbook.llm.language import drop_unidentified, has_letter, train_language_model
from meterbook.llm.minhash import drop_near_duplicates
from meterbook.llm.mixing import mix_sources
from meterbook.llm.queries import HOLDOUT_EXPR, DEFAULT_MIX_CONFIG, read_corpus_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents, labelled or not, whose probability of being in one of the labelled languages exceeds 50%.

    Null, empty and letterless texts are dropped. If there is no labelled training data, all other documents are kept.
    """
    model = train_language_model(docs.where(f"NOT {HOLDOUT_EXPR}"))
    return drop_unidentified(docs, model) if model.trees else docs.where(has_letter())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, keeping every row and adjusting ``n_chars`` by the change in text length."""
    return _apply_edit_and_update_n_chars(docs, redact_secrets)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into shuffled shards at each source's target weight. Texts without words are dropped."""
    return _apply_edit_and_update_n_chars(
        docs, lambda df: mix_sources(df, DEFAULT_MIX_CONFIG)
    )


def _apply_edit_and_update_n_chars(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if "n_chars" not in docs.columns:
        return transform(docs)
    original_length_col = unique_column_name(docs, "length_before")
    edited_df = transform(docs.withColumn(original_length_col, length("text")))
    length_delta = coalesce(length("text") - col(original_length_col), lit(0))
    return edited_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
