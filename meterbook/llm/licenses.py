"""License detection by n-gram diagonal voting, using only built-in DataFrame functions.

Every word trigram in a text is hashed and joined to its positions in the templates. Each match votes for a
diagonal, the word offset at which the template would start. A diagonal matching every template n-gram is an exact
match. The others are merged with nearby diagonals, to tolerate inserted and deleted words, and then verified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    posexplode,
    size,
    split,
    translate,
    xxhash64,
)

from meterbook.llm.frames import document_key, materialize, text_column, with_bands
from meterbook.llm.license_templates import TEMPLATES, LicenseTemplate

NGRAM_WORDS = 3
MAX_DRIFT = 8
# Shorter templates are license names and must match exactly, since changing one word changes their meaning.
MIN_INEXACT_WORDS = 12
# Limit the total template length because the templates are broadcast.
MAX_TEMPLATE_CHARACTERS = 5_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _explode_ngrams(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per position ``at``, with the n-gram's ``words``, their hash and n_words.

    An empty sentinel word is prepended at position -1, so that even an empty text produces a row.
    """
    lowercase_text = translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    tokenized_df = texts_df.withColumn(
        "text", split(concat_ws("", lit(" "), lowercase_text, lit(" ")), SEPARATORS)
    )
    shifted_cols = [
        F.slice("text", shift + 1, size("text")).alias(f"word{shift}")
        for shift in range(NGRAM_WORDS)
    ]
    ngrams_df = tokenized_df.withColumn("n_words", size("text") - 2).select(
        "*", posexplode(arrays_zip(*shifted_cols)).alias("at", "words")
    )
    return ngrams_df.withColumns({"at": col("at") - 1, "gram": xxhash64("words")}).drop(
        "text"
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    columns = [
        lit(list(values)).alias(name)
        for name, values in zip(LicenseTemplate._fields, zip(*templates))
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*columns))
    )
    too_short_error = f"raise_error(concat('A template for ', label, ' has under {NGRAM_WORDS} words'))"
    return (
        _explode_ngrams(templates_df.selectExpr("pos AS number", "col.*"))
        .where(
            f"if(n_words < {NGRAM_WORDS}, {too_short_error}, at BETWEEN 0 AND n_words - {NGRAM_WORDS})"
        )
        .selectExpr(
            "gram AS template_gram",
            "words AS template_words",
            "struct(number, label, base, n_words AS length, hallmark <> '' AS has_hallmark) AS template",
            "at AS template_at",
            "concat_ws(' ', words.*) = hallmark AS is_hallmark",
        )
    )


def _match_template_ngrams(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the n-grams that match a template, plus a sentinel row at position -1 for each input row."""
    ngrams_df = _explode_ngrams(docs.select(document_key().alias("doc"), text_column()))
    # The hash is the only join key; the words are compared only when the hashes match.
    join_condition = expr(
        "gram = template_gram AND array_contains(array(words), template_words)"
    )
    joined_df = ngrams_df.join(
        broadcast(_build_template_ngrams(docs.sparkSession, templates)),
        join_condition,
        "left",
    )
    matches_df = joined_df.where("at = -1 OR template_at IS NOT NULL")
    return matches_df.select(
        "doc", "n_words", "at", "template", "template_at", "is_hallmark"
    )


def _count_ordered_matches(votes_col: str) -> Column:
    """Count the words covered by the sorted votes, skipping any that do not advance in both text and template."""
    increment_sql = (
        f"least({NGRAM_WORDS}, vote.at - last.at, vote.template_at - last.template_at)"
    )
    return expr(f"""aggregate(
        {votes_col},
        named_struct('at', -{NGRAM_WORDS}, 'template_at', -{NGRAM_WORDS}, 'words', 0),
        (last, vote) -> if({increment_sql} > 0, struct(vote.at, vote.template_at, last.words + {increment_sql} AS words), last),
        last -> last.words)""")


def _build_spans(matches_df: DataFrame, min_similarity: float) -> DataFrame:
    diagonals_df = (
        matches_df.where("at >= 0")
        .groupBy("doc", "template", expr("at - template_at AS diagonal"))
        .agg(
            expr("collect_set(struct(at, template_at)) AS votes"),
            F.max("is_hallmark").alias("is_hallmark"),
        )
        .withColumn(
            "exact_at",
            expr(
                f"if(size(votes) = template.length - {NGRAM_WORDS - 1}, diagonal, NULL)"
            ),
        )
    )
    return (
        with_bands(diagonals_df, ["doc", "template", "exact_at"], MAX_DRIFT)
        .groupBy("doc", "template", "exact_at", "band")
        .agg(
            expr("sort_array(flatten(collect_list(votes))) AS votes"),
            F.max("is_hallmark").alias("is_hallmark"),
        )
        .where(f"exact_at IS NOT NULL OR template.length >= {MIN_INEXACT_WORDS}")
        .where("is_hallmark OR NOT template.has_hallmark")
        .withColumn("first_word", expr("bigint(votes[0].at)"))
        .withColumn(
            "end_word", expr(f"bigint(element_at(votes, -1).at + {NGRAM_WORDS})")
        )
        .withColumn(
            "similarity",
            _count_ordered_matches("votes")
            / expr("greatest(template.length, end_word - first_word)"),
        )
        .where(col("similarity") >= min_similarity)
        .select(
            "doc",
            "template.label",
            "template.base",
            "first_word",
            "end_word",
            "similarity",
        )
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return one row per verified match: doc_id, label, base, first_word, end_word (exclusive) and similarity.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word positions are
    zero-based. Similarity is the number of words matched in order, divided by the template length or the span
    length, whichever is greater. Duplicate rows are counted once.
    """
    return (
        _build_spans(_match_template_ngrams(docs, templates), min_similarity)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Summarize the matches from ``find_license_spans``, returning one row per input row.

    n_base is the number of base phrase matches, and first_word and last_word are their minimum and maximum start
    positions, or null if there are none. base_labels and labels are deduplicated, sorted and comma-separated.
    score is the highest similarity, or 0 if nothing matches.

    Null text is treated as empty. Texts are never truncated, and empty input produces an empty result.
    """
    matches_df = materialize(_match_template_ngrams(docs, templates))
    summary_df = (
        _build_spans(matches_df, min_similarity)
        .groupBy("doc")
        .agg(
            expr("count_if(base) AS n_base"),
            expr("min(first_word) FILTER (WHERE base) AS first_word"),
            expr("max(first_word) FILTER (WHERE base) AS last_word"),
            expr("collect_set(label) FILTER (WHERE base) AS base_labels"),
            expr("collect_set(label) AS labels"),
            expr("max(similarity) AS score"),
        )
    )
    return (
        matches_df.where("at = -1")
        .join(summary_df.hint("rebalance"), "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "bigint(n_words) AS n_words",
            "nvl(n_base, 0) AS n_base",
            "first_word",
            "last_word",
            "concat_ws(',', sort_array(base_labels)) AS base_labels",
            "concat_ws(',', sort_array(labels)) AS labels",
            "nvl(score, 0) AS score",
        )
    )
