"""Credential detection in text, using ownership counts to distinguish copied examples from leaks.

A key from a tutorial appears under many unrelated owners. A real key appears under only one owner, however often that
owner repeats it.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from lendpulse.functions.json_values import with_pushdown_barrier
from lendpulse.llm.batches import map_text_batches, sanitize_text
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.operators.joins import apart_from, lookup_join
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize


class DetectionRule(NamedTuple):
    """A `pattern` that captures a candidate value of at least `min_length` characters. `hint` is a prefilter regex."""

    kind: str
    pattern: str
    min_length: int
    hint: str


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
BASE_RULES = (
    DetectionRule(
        "assign", _ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)", 6, _ASSIGNMENT_PATTERN
    ),
    DetectionRule("access", "(AKIA[A-Z0-9]+)", 20, "AKIA"),
    DetectionRule("hex", "([0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
)
# This pattern is too common to report every match. It is reported only when ownership suggests a leak.
OPAQUE_RULE = DetectionRule(
    "opaque", "([A-Za-z0-9+/_-]{20,})", 20, "[A-Za-z][0-9]+[A-Za-z]"
)
SECRET_KINDS = [rule.kind for rule in (*BASE_RULES, OPAQUE_RULE)]

# Keywords that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|password|your|xxxx|123456",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5
# Random strings switch between digits, uppercase and lowercase about every other character; names and paths do not.
_CHAR_RUN_PATTERN = re.compile("[0-9]+|[A-Z]?[a-z]+|[A-Z]+")
_MAX_MEAN_RUN_LENGTH = 3

# Labels that identify the hex value right after them as a commit id or checksum.
_DIGEST_LABEL_PATTERN = re.compile(
    r"\b(?:commits?|revision|checksum|digest|md5|sha-?(?:1|256|512))\W{1,3}\Z",
    re.IGNORECASE,
)
_LABEL_LOOKBEHIND_CHARS = 16

# Replacement text by verdict. Copied examples and digests are not secrets, so they are not redacted.
MASKS = {"live": "[SECRET]", "shared": "[SECRET]", "placeholder": "[EXAMPLE]"}

_SPAN_FIELDS = {
    "start": pa.int64(),
    "rule": pa.int32(),
    "end": pa.int64(),
    "match_start": pa.int64(),
}
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            **_SPAN_FIELDS,
            "hash": pa.string(),
            "random": pa.bool_(),
            "labelled": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository columns, and the minimum count of each for a value to be a copied example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end, verdict, owners, repositories, match_start)` spans in `text`.

    `start` and `end` (exclusive) are the value's offsets in code points. `match_start` is the start of the full match,
    which for an assignment includes the name before the value. Spans are sorted by `match_start`, then in
    `SECRET_KINDS` order. The counts are the distinct owners and repositories of the value across `documents` and, if
    given, the `corpus` they were selected from. The verdict is the first that applies of `example` (widely copied),
    `digest` (labelled as a commit or checksum), `placeholder` (does not look random), `shared` (multiple owners) and
    `live`. All `BASE_RULES` matches are reported. An `opaque` match is reported only if it is shared or live.

    Null or empty texts have no spans, and long texts are scanned in full. Null counts as one owner, and as one
    repository per owner. Returns one row per input row, and duplicate rows do not affect the counts. Empty input
    returns no rows. Other columns are preserved, except that an existing `secrets` column is replaced.
    """
    clean, flagged = _split_by_candidates(documents.drop("secrets"), ownership, corpus)
    return flagged.unionByName(clean.withColumn("secrets", array())).select(
        "row.*", "secrets"
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    corpus: DataFrame | None = None,
    masks: Mapping[str, str] = MASKS,
) -> DataFrame:
    """Redact the `scan_secrets` spans in `text` whose verdict is in `masks`, preserving all rows and columns.

    Overlapping spans share the first span's mask. Texts with nothing to redact, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            (
                _mask_spans(*pair, masks)
                for pair in zip(texts.to_pylist(), secrets.to_pylist())
            ),
            pa.string(),
        )

    clean, flagged = _split_by_candidates(documents, ownership, corpus)
    redacted = flagged.select(
        col("row")
        .withField("text", mask_batch(sanitize_text("row.text"), "secrets"))
        .alias("row")
    )
    return clean.union(redacted).select("row.*")


def _split_by_candidates(
    documents: DataFrame, ownership: OwnershipConfig, corpus: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split documents, each wrapped in a `row` struct, into those without candidates and the rest with `secrets`.

    Texts are scanned once. Those without candidates are then identified by checksum, so very few are shuffled.
    """
    row = col("row")
    candidates = map_text_batches(
        _find_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString(), "row.text"
    )
    rows = documents.select(struct("*").alias("row"))
    flagged = with_pushdown_barrier(rows, candidates=candidates).where(
        size("candidates") > 0
    )
    flagged = materialize(flagged.withColumn("suspect", monotonically_increasing_id()))
    content_keys = [
        xxhash64("row.text").alias("hash"),
        zeroifnull(crc32("row.text")).alias("checksum"),
    ]
    flagged_keys = materialize(flagged.select(content_keys).distinct())
    clean = apart_from(
        rows.select(*content_keys, row), flagged_keys, flagged_keys.columns
    ).select("row")

    ownership_cols = [
        row[ownership.owner].alias("owner"),
        row[ownership.repository].alias("repository"),
    ]
    all_matches = matches = flagged.select(
        "suspect", *ownership_cols, inline("candidates")
    )
    if corpus is not None:
        all_matches = union_by_name(
            [
                matches,
                corpus.select(struct("*").alias("row")).select(
                    *ownership_cols, inline(candidates)
                ),
            ]
        )
    repos_per_owner = (
        all_matches.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    ownership_counts = repos_per_owner.groupBy("hash").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    ownership_counts = materialize(ownership_counts)

    owners = col("owners")
    repositories = col("repositories")
    is_example = (owners >= ownership.example_owners) & (
        repositories >= ownership.example_repositories
    )
    verdict = when(is_example, "example").when(col("labelled"), "digest")
    verdict = verdict.when(~col("random"), "placeholder").when(owners > 1, "shared")
    classified = lookup_join(
        matches.drop("owner", "repository"), ownership_counts, ["hash"]
    ).withColumns(
        {"kind": lit(SECRET_KINDS)[col("rule")], "verdict": verdict.otherwise("live")}
    )
    is_reported = (col("kind") != OPAQUE_RULE.kind) | col("verdict").isin(
        "shared", "live"
    )
    span = struct(
        "kind", "start", "end", "verdict", "owners", "repositories", "match_start"
    ).alias("span")
    sorted_spans = sort_array(
        collect_list(when(is_reported, struct("match_start", "rule", span)))
    )
    spans = classified.groupBy("suspect").agg(sorted_spans["span"].alias("secrets"))
    return clean, flagged.join(spans, "suspect").select("row", "secrets")


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate((*BASE_RULES, OPAQUE_RULE)):
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            text = texts[index].as_py()
            matches = (
                _find_opaque_matches(text, candidates[index])
                if rule == OPAQUE_RULE
                else _find_rule_matches(text, rule)
            )
            candidates[index] += [
                (
                    match.start(1),
                    rule_index,
                    match.end(),
                    match.start(),
                    *_classify_candidate(text, *match.span(1), rule),
                )
                for match in matches
            ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _find_rule_matches(text: str, rule: DetectionRule) -> Iterator[re.Match]:
    return (
        match
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    )


def _find_opaque_matches(text: str, base_spans: list[tuple]) -> Iterator[re.Match]:
    """Yield matches for long, random-looking alphanumeric strings that `base_spans` do not fully cover."""
    covered = bytearray(len(text))
    for start, _, end, *_ in base_spans:
        covered[start:end] = b"\1" * (end - start)
    for match in _find_rule_matches(text, OPAQUE_RULE):
        value = match[1]
        looks_random = re.search(OPAQUE_RULE.hint, value) and len(
            value
        ) <= _MAX_MEAN_RUN_LENGTH * len(_CHAR_RUN_PATTERN.findall(value))
        if looks_random and not all(covered[match.start() : match.end()]):
            yield match


def _classify_candidate(
    text: str, start: int, end: int, rule: DetectionRule
) -> tuple[str, bool, bool]:
    """Return the value's hash (its grouping key), whether it looks random, and whether it is labelled as a digest."""
    value = text[start:end]
    char_probs = [count / len(value) for count in Counter(value).values()]
    is_high_entropy = (
        -sum(prob * math.log2(prob) for prob in char_probs)
        >= _MIN_ENTROPY_BITS_PER_CHAR
    )
    is_digest = rule.kind == "hex" and bool(
        _DIGEST_LABEL_PATTERN.search(
            text, max(start - _LABEL_LOOKBEHIND_CHARS, 0), start
        )
    )
    return (
        hashlib.sha256(value.encode()).hexdigest(),
        is_high_entropy and not _PLACEHOLDER_PATTERN.search(value),
        is_digest,
    )


def _mask_spans(text: str, secrets: list[dict], masks: Mapping[str, str]) -> str:
    parts, cursor = [], 0
    for span in (span for span in secrets if span["verdict"] in masks):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], masks[span["verdict"]]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


@corpus_job
def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's full matches with counts by kind and verdict (owner: `source`, repository: `doc_id`)."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.match_start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return scan_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text", "source")
    ).select(
        "doc_id",
        *(count_spans("kind", rule.kind) for rule in BASE_RULES),
        sha2(
            format_spans(
                F.filter("secrets", lambda span: span.kind != OPAQUE_RULE.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        *(
            count_spans("verdict", verdict)
            for verdict in ("live", "shared", "placeholder", "example", "digest")
        ),
    )
