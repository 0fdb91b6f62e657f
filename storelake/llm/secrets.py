"""Secret scanning that uses ownership counts to distinguish copied examples from live credentials.

An example key from documentation appears under many unrelated owners; a leaked key appears under
one. Each candidate is hashed, and distinct owners and repositories are counted per hash across the
corpus. Only native Spark expressions are used. Texts are read once and never shuffled, and secrets
are never written in plaintext.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from storelake.functions.columns import first_match
from storelake.operators.joins import join_on
from storelake.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret.

    Accepts leftmost matches of ``pattern`` with at least ``min_length`` characters in capture
    group ``value_group``.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Well-known secret formats, reported regardless of ownership.
FIXED_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Any other long alphanumeric token, reported only if classified as live.
OPAQUE = Detector(
    "opaque",
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?[0-9])(?=[\w+/-]*?[A-Za-z])[\w+/-]+",
)
# Keywords that indicate a placeholder value.
PLACEHOLDER_WORDS = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx"
VERDICTS = ("live", "shared", "example", "placeholder")

_DETECTORS = (*FIXED_DETECTORS, OPAQUE)
_FINDING = (
    "kind",
    "start",
    "end",
    "secret_sha256",
    "n_owners",
    "n_repositories",
    "verdict",
)


@dataclass(frozen=True)
class OwnershipRules:
    """Ownership and entropy thresholds for classifying candidate secrets."""

    example_owners: int = 3
    """Minimum number of owners to classify a value as an example."""
    example_repositories: int = 10
    """Minimum number of repositories to classify a value with multiple owners as an example."""
    min_entropy: float = 2.5
    """Minimum entropy for values in a well-known format, in bits per character."""
    min_opaque_entropy: float = 3.5
    """Minimum entropy for all other values, in bits per character."""


def scan_secrets(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return each row's id and its ``findings``, ordered by start and then by detector.

    A finding has a ``kind``, ``start`` and ``end`` (code points, end exclusive), the
    ``secret_sha256`` of its value, that value's ``n_owners`` and ``n_repositories``, and a
    ``verdict``: ``example`` if widely copied, ``placeholder`` if it has low entropy or a
    placeholder keyword, ``shared`` if it has multiple owners, and otherwise ``live``.

    Null and empty texts have no findings. Null owners count as one owner, and an owner's null
    repositories as one repository. Duplicate rows each get findings but do not inflate the counts.
    """
    matches = [_find_matches(col(text_col), detector) for detector in _DETECTORS]
    # Materialize so that the nondeterministic row ids are assigned only once.
    scanned_df = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            col(id_col).alias("id"),
            col(owner_col).alias("owner"),
            col(repository_col).alias("repository"),
            array(*matches).alias("found"),
        )
    )
    candidates_df = materialize(_extract_candidates(scanned_df))
    enriched_df = join_on(
        candidates_df, count_ownership(candidates_df), ["secret_sha256"]
    )
    reported_df = enriched_df.withColumn("verdict", _verdict(rules)).filter(
        (col("kind") != OPAQUE.kind) | (col("verdict") == "live")
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", struct(*_FINDING).alias("finding")))
    )
    findings_df = reported_df.groupBy("row").agg(
        sorted_findings["finding"].alias("findings")
    )
    return scanned_df.join(findings_df, "row", "left").select(
        col("id").alias(id_col), coalesce("findings", array()).alias("findings")
    )


def count_ownership(candidates_df: DataFrame) -> DataFrame:
    """Compute ``n_owners`` and ``n_repositories`` for each ``secret_sha256``.

    Each step partially aggregates before the shuffle, so a very common value causes no skew.
    """
    ownership_df = candidates_df.select(
        "secret_sha256", "owner", "repository"
    ).distinct()
    repo_counts_df = ownership_df.groupBy("secret_sha256", "owner").count()
    return repo_counts_df.groupBy("secret_sha256").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return each match's length, preceding gap and value summary, or null if nothing matches."""
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )

    def summarize_match(match: Column) -> Column:
        return struct(
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["value"]) >= detector.min_length).alias("long_enough"),
            sha2(match["value"], 256).alias("secret_sha256"),
            _entropy(match["value"]).alias("entropy"),
            match["value"].rlike(PLACEHOLDER_WORDS).alias("says_placeholder"),
        )

    return when(text.rlike(detector.pattern), transform(matches, summarize_match))


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda character: 1 - length(replace(value, character)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _extract_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per qualifying match, with offsets. Windows are partitioned by document."""
    matches_df = scanned_df.select(
        "*", posexplode("found").alias("detector", "matches")
    ).select(
        "row",
        "owner",
        "repository",
        "detector",
        posexplode("matches").alias("nth", "match"),
    )
    match_window = Window.partitionBy("row", "detector").orderBy("nth")
    spans_df = (
        matches_df.select("*", "match.*")
        .drop("match")
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "kind", lit([detector.kind for detector in _DETECTORS])[col("detector")]
        )
        .filter("long_enough")
    )
    is_fixed = col("kind") != OPAQUE.kind
    max_fixed_end = F.max(when(is_fixed, col("end")).otherwise(0))
    is_covered = max_fixed_end.over(Window.partitionBy("row").orderBy("start")) >= col(
        "end"
    )
    return spans_df.withColumn("covered", is_covered).filter(is_fixed | ~col("covered"))


def _verdict(rules: OwnershipRules) -> Column:
    is_shared = col("n_owners") > 1
    in_many_repositories = col("n_repositories") >= rules.example_repositories
    is_opaque = col("kind") == OPAQUE.kind
    min_entropy = when(is_opaque, rules.min_opaque_entropy).otherwise(rules.min_entropy)
    conditions = {
        "example": (col("n_owners") >= rules.example_owners)
        | (is_shared & in_many_repositories),
        "placeholder": col("says_placeholder") | (col("entropy") < min_entropy),
        "shared": is_shared,
    }
    return first_match(conditions, "live")
