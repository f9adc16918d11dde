"""Secret scanning based on ownership frequency, using only built-in DataFrame functions.

Regex rules find candidates, which are counted by value hash across the corpus. A value that appears in many
repositories with many owners is treated as an example copied from documentation. A value that has few owners and
looks random enough is probably a live credential. Raw secret values are never shuffled or written.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from meterbook.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize,
    settled,
    unique_column_name,
    text_column,
)
from meterbook.operators.keyed import skew_join


class SecretRule(NamedTuple):
    """A regex whose ``group`` captures the secret and must end the match. Values below ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Matches of these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published token formats. Matches are reported only if they are classified as live.
PROVIDER_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])", 1
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s:/@]{8,}+)(?=@)", 1),
)
RULES = BASE_RULES + PROVIDER_RULES

# Values that are not usable credentials: plain numbers, variable references and documentation placeholders.
PLACEHOLDER_PATTERN = r"(?i)^[0-9.-]+$|^[$<{%]|^(os\.environ|process\.env)|example|changeme|placeholder|redacted|your[_-]|x{6}"
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's owner and repository, and the thresholds for classifying a value as an example.

    For corpora without repository metadata, each distinct text counts as a repository, so mirrored files count once.
    A null owner or repository counts as one additional distinct value.
    """

    owner: str = "source"
    repository: str = "xxhash64(text)"
    example_owners: int = 3
    example_repositories: int = 5


def _extract_matches(rule_index: int, rule: SecretRule) -> Column:
    """Return an array with the rule's leftmost matches, each with its value and the length of the preceding gap."""
    text, pattern = text_column(), lit(rule.pattern)
    matches = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
        transform(split(text, rule.pattern), length).alias("gap"),
    )
    rule_matches = array(
        struct(lit(rule_index).alias("rule"), matches.alias("matches"))
    )
    return when(text.rlike(rule.pattern), rule_matches).otherwise(array())


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    holder = expr(
        f"named_struct('owner', {ownership.owner}, 'repository', {ownership.repository})"
    )
    matches_by_rule = inline(
        concat(
            *[
                _extract_matches(rule_index, rule)
                for rule_index, rule in enumerate(RULES)
            ]
        )
    )
    looks_random = size(array_distinct(split("value", ""))) >= MIN_DISTINCT_CHARACTERS
    matches = (
        docs.select(document_key().alias("doc"), holder.alias("holder"), text_column())
        .select("doc", "holder", matches_by_rule)
        .select("doc", "holder", "rule", posexplode("matches"))
        .select("doc", "holder", "rule", "pos", "col.*")
        .where("match IS NOT NULL")
        .withColumns(
            {
                "secret_hash": sha2("value", 256),
                "looks_live": looks_random & ~col("value").rlike(PLACEHOLDER_PATTERN),
            }
        )
        .withColumns({"match": length("match"), "value": length("value")})
        .distinct()
    )
    end_offset = F.sum(col("gap") + col("match")).over(
        Window.partitionBy("doc", "holder", "rule").orderBy("pos")
    )
    min_length = lit([rule.min_length for rule in RULES])[col("rule")]
    return matches.withColumn("end", end_offset).where(col("value") >= min_length)


@settled
def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per candidate, with a verdict and the corpus-wide n_owners and n_repositories of its secret_hash.

    Each row also has the ``doc`` key, the rule's index and ``kind``, and start, value_start and end as zero-based code
    point offsets. The verdict is 'example' for a widely copied value, otherwise 'live' or 'inert' depending on whether
    it looks like a real credential. Null and empty texts have no candidates, and duplicate rows count once.
    """
    candidates = materialize(_find_candidates(docs, ownership))
    ownership_counts = candidates.groupBy("secret_hash").agg(
        expr("count(DISTINCT struct(holder.owner)) AS n_owners"),
        expr("count(DISTINCT struct(holder.repository)) AS n_repositories"),
    )
    is_example = f"n_owners >= {ownership.example_owners} AND n_repositories >= {ownership.example_repositories}"
    return (
        skew_join(candidates, ownership_counts, ["secret_hash"], "inner")
        .withColumn("kind", lit([rule.kind for rule in RULES])[col("rule")])
        .selectExpr(
            "doc",
            "rule",
            "kind",
            "end - match AS start",
            "end - value AS value_start",
            "end",
            "secret_hash",
            "n_owners",
            "n_repositories",
            f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'live' ELSE 'inert' END AS verdict",
        )
        .distinct()
    )


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return doc_id and a possibly empty ``spans`` array, sorted by start and then rule, for each input row.

    Each span has start, end, kind, verdict and ``base``. Spans include all base rule candidates and live provider
    rule candidates. Texts are never truncated, and empty input produces empty output.
    """
    is_base_rule = f"rule < {len(BASE_RULES)}"
    spans = (
        find_secrets(docs, ownership)
        .where(f"{is_base_rule} OR verdict = 'live'")
        .groupBy("doc")
        .agg(
            expr(
                f"sort_array(collect_list(struct(start, rule, end, kind, verdict, {is_base_rule} AS base))) AS spans"
            )
        )
    )
    return skew_join(
        docs.select(document_key().alias("doc")), spans, ["doc"]
    ).selectExpr("doc.doc_id", "nvl(spans, array()) AS spans")


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text. Split into characters once, since every ``substr`` would rescan from the start."""

    def slice_spans(characters: Column) -> Column:
        return transform(
            spans,
            lambda span: array_join(
                F.slice(characters, span.start + 1, span.end - span.start), ""
            ),
        )

    return flatten(transform(array(split(text, "")), slice_spans))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each live secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets are replaced by a single mask. Example and inert values are not redacted, and texts without a
    live secret, including nulls, are unchanged.
    """
    live_secrets = find_secrets(docs, ownership).where("verdict = 'live'")
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    plan_col = unique_column_name(docs, "redaction")
    plans = (
        live_secrets.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy("doc")
        .agg(
            expr(
                """sort_array(collect_list(struct(nvl(reach, 0) AS start, value_start AS end))
                FILTER (WHERE reach IS NULL OR reach < value_start)) AS kept"""
            ),
            F.max("end").alias("tail"),
        )
        .select(struct("doc", "kept", "tail").alias(plan_col))
    )
    text, plan = text_column(), col(plan_col)
    redacted = array_join(
        array_append(_extract_span_texts(text, plan.kept), substr(text, plan.tail + 1)),
        mask,
    )
    joined = docs.join(
        broadcast_if_small(plans, live_secrets), document_key() == plan.doc, "left"
    )
    return joined.withColumn(
        "text", when(plan.isNotNull(), redacted).otherwise(text)
    ).drop(plan_col)
