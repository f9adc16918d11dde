"""Entry points that run each corpus operator on a folder of Parquet tables with its production settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    expr,
    regexp_replace,
    sha2,
    size,
)

from meterbook.llm.credentials import BASE_RULES, scan_secrets
from meterbook.llm.decontamination import detect_contamination
from meterbook.llm.embeddings import near_duplicate_vectors
from meterbook.llm.frames import WHITE_SPACE
from meterbook.llm.language import train_language_model, with_languages
from meterbook.llm.licenses import scan_licenses
from meterbook.llm.minhash import find_near_duplicates
from meterbook.llm.mixing import MixConfig, plan_mix
from meterbook.llm.passages import remove_repeated_passages
from meterbook.llm.periodic_runs import collapse_runs
from meterbook.llm.prefix_trie import build_prefix_trie
from meterbook.llm.quality import score_quality
from meterbook.llm.token_counts import with_token_counts
from meterbook.llm.warc import extract_pages, read_archives, write_archives
from meterbook.sources.scratch import create_scratch_folder

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1))
# Hold out 20% of the documents from training to measure prediction accuracy. Null IDs are always held out.
HOLDOUT_EXPR = "nvl(crc32(string(doc_id)) % 5 = 0, true)"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: documents, benchmark, embeddings, pages or conversations."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license phrases and notices in each document."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links to near-duplicates with the same label, its cluster, and whether it is kept."""
    return near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens, using both the best unigram segmentation and the vocabulary's merges."""
    docs_with_counts = with_token_counts(read_corpus_table(spark, folder, "documents"))
    return docs_with_counts.select("doc_id", "n_tokens", "n_merged_tokens")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on a sample of the labelled, non-holdout documents."""
    docs = read_corpus_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "lang", f"{HOLDOUT_EXPR} AS held_out"
    )
    model = train_language_model(docs.where("NOT held_out"))
    return with_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    return detect_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled from each document for the mix, and the shards they are assigned to."""
    summary = plan_mix(
        read_corpus_table(spark, folder, "documents"), DEFAULT_MIX_CONFIG
    ).summary()
    return summary.withColumn(
        "shards", concat_ws(",", col("shards").cast("array<string>"))
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed word ranges.

    ``has_repeat`` is true for both the source document and the duplicate.
    """
    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "removed_words > 0 OR is_source AS has_repeat",
        "n_words",
        "removed_words",
        "concat_ws(',', transform(removed, words -> concat(words.start, ':', words.end))) AS spans",
        "text",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(
        read_corpus_table(spark, folder, "pages"),
        archive_dir,
        datetime.now(UTC),
        rename=False,
    )
    return extract_pages(read_archives(spark, archive_dir), allow_gaps=False).drop(
        "url"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, their counts, and a digest of the base spans."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"concat_ws(',', transform({spans_expr}, span -> concat(span.kind, ':', span.start, ':', span.end)))"

    return scan_secrets(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in BASE_RULES
        ],
        f"sha2({format_spans_sql('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        *[
            f"bigint(size(filter(spans, span -> span.verdict = '{verdict}'))) AS n_{verdict}"
            for verdict in ("live", "example")
        ],
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, its quality probability from the rules' votes, and whether it is kept."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(read_corpus_table(spark, folder, "documents"))
    return scored.selectExpr(
        "doc.doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality",
        "concat_ws(',', objections) AS objections",
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of all runs and of the collapsed text.

    Ties for the most repeated run are broken by earliest start, then by shortest period.
    """
    # Exponents are compared as exact fractions. The runs are already sorted in tie-breaking order.
    best_run_expr = "if(best IS NULL OR run.length * best.period > best.length * run.period, run, best)"
    run_lines_expr = r"concat_ws('', transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')))"
    # A single space is by far the most common separator and does not need replacing.
    normalized_text = btrim(
        regexp_replace(
            expr("nvl(text, '')"), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
        )
    )
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn(
            "best",
            expr(f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_expr})"),
        )
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "best.*",
            expr("1000 * best.length DIV best.period AS exponent_milli"),
            sha2(expr(run_lines_expr), 256).alias("runs_sha256"),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
            "n_words",
            "removed_words",
        )
    )


def prefix_trie_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every node of the conversations' prefix trie, with a digest of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    nodes = trie.nodes.drop("content").join(
        trie.end_digests(), ["conv_id", "depth"], "left"
    )
    return nodes.withColumn("ends_sha256", expr("nvl(ends_sha256, sha2('', 256))"))
