"""Incremental secret scanning over a version history, with a cache that avoids rescanning identical content.

Each version's text is a blob, identified by its SHA-256. The cache records the rule versions each blob was scanned
with and the match offsets. A run scans only the missing (blob, rule version) pairs, appends the results, and joins
the findings back to all paths. A new or changed rule therefore costs one pass of that rule alone. The cache never
stores secret values.

Uses only DataFrame functions, applied to full texts. Duplicates are reduced before any shuffle by blob, and the final
join reads two materialised tables so that adaptive query execution can split skewed blobs shared by many paths. A
Bloom filter excludes already scanned texts from later scan shuffles, and clean texts from the redaction shuffle.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashgauge.llm.columns import unique_column_name, text_or_empty
from crashgauge.llm.sieve import split_by_bloom_filter
from crashgauge.operators.basics import broadcast_if_small
from crashgauge.sources.folders import list_finished_versions, new_version
from crashgauge.sources.tables import save_table, scratch_table

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost non-overlapping matches are findings. It must not match the empty string.

    Capture group ``secret_group`` holds the secret and must end where the match ends. Secrets shorter than
    ``least_length`` characters are dropped. ``marker`` is a substring of every match, used to prefilter blobs.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    least_length: int = 1
    marker: str = ""

    @property
    def version(self) -> str:
        """A hash of the rule's fields that changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hex strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", marker="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials that have a published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        marker="PRIVATE KEY-----",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", marker="_"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", marker="xox"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", marker=".eyJ"),
    Rule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", 1, marker="Bearer "),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, marker="://"),
)
STANDARD_RULES = GENERIC_RULES + FORMAT_RULES

_FINDINGS_SCHEMA = "array<struct<start: bigint, rule: int, end: bigint, kind: string, first_byte: bigint, end_byte: bigint>>"


def blob_id() -> Column:
    """Return the 32-byte SHA-256 content hash of a row's text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def _path_hash(path: Sequence[str]) -> Column:
    return F.xxhash64(*path).alias("holder")


def _match_lengths(rule: Rule) -> Column:
    """For each match of a pending rule, return its lengths and its end offset relative to the previous match's end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("step"),
            (F.octet_length(segment["gap"]) + F.octet_length(segment["match"])).alias(
                "byte_step"
            ),
            F.length(segment["match"]).alias("length"),
            F.octet_length(segment["secret"]).alias("secret_bytes"),
            (F.length(segment["secret"]) >= rule.least_length).alias("counts"),
        )

    should_extract = (
        F.array_contains("rule_versions", rule.version)
        & text.contains(rule.marker)
        & text.rlike(rule.pattern)
    )
    return F.when(should_extract, F.transform(segments, measure_segment)).otherwise(
        F.array()
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per finding.

    Spark's regex extraction does not return offsets, so they are computed as running sums of match and gap lengths.
    """
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    end = F.sum("step").over(running_window)
    end_byte = F.sum("byte_step").over(running_window)
    return (
        blobs.select("blob_id", F.inline(F.concat(*map(_match_lengths, rules))))
        .distinct()
        .select(
            "blob_id",
            "rule_version",
            (end - F.col("length")).alias("start"),
            end.alias("end"),
            (end_byte - F.col("secret_bytes")).alias("first_byte"),
            end_byte.alias("end_byte"),
            "counts",
        )
        .filter("counts")
        .drop("counts")
    )


class ScanCache:
    """An append-only cache. Each run commits ``scanned`` and ``findings`` tables, or neither if it is interrupted."""

    def __init__(
        self,
        spark: SparkSession,
        cache_dir: str,
        rules: Sequence[Rule] = STANDARD_RULES,
    ) -> None:
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._folder = cache_dir
        self._rules = rules
        self._versions = F.lit([rule.version for rule in rules])

    def table(self, table_name: str) -> DataFrame | None:
        """Read ``scanned`` or ``findings`` across all completed runs, or return None if there are none."""
        table_paths = [
            f"{run_dir}/{table_name}"
            for run_dir in list_finished_versions(self._spark, self._folder).values()
        ]
        return self._spark.read.parquet(*table_paths) if table_paths else None

    def update(self, versions: DataFrame, path: Sequence[str]) -> DataFrame:
        """Scan the uncached (blob, rule version) pairs and return each row's ``path`` columns and ``blob_id``."""
        blob_paths = scratch_table(versions.select(*path, blob_id().alias("blob_id")))
        pending = blob_paths.groupBy("blob_id").agg(
            F.min(_path_hash(path)).alias("holder")
        )
        cached_rule_versions = F.array()
        if (scanned := self.table("scanned")) is not None:
            scan_history = scanned.groupBy("blob_id").agg(
                F.flatten(F.collect_list("rule_versions")).alias("seen")
            )
            pending = pending.join(scan_history, "blob_id", "left")
            cached_rule_versions = F.coalesce("seen", cached_rule_versions)
        pending = pending.select(
            "blob_id",
            "holder",
            F.array_except(self._versions, cached_rule_versions).alias("rule_versions"),
        )

        with new_version(self._spark, self._folder) as run_dir:
            pending = save_table(
                pending.filter(F.size("rule_versions") > 0), f"{run_dir}/scanned"
            )
            if scanned is not None:
                versions, _ = split_by_bloom_filter(
                    versions, _path_hash(path), pending.select("holder")
                )
            # Scan one representative path per blob. Including the path hash in the join key avoids skew from duplicates.
            texts = versions.select(
                blob_id().alias("blob_id"),
                _path_hash(path),
                text_or_empty().alias("text"),
            )
            blobs = texts.join(pending, ["blob_id", "holder"])
            save_table(_scan(blobs, self._rules), f"{run_dir}/findings")
        return blob_paths

    def findings(self) -> DataFrame:
        """Return a materialised table of ``blob_id`` and ``findings`` for blobs that match a current rule."""
        rule_index = (F.array_position(self._versions, F.col("rule_version")) - 1).cast(
            "int"
        )
        kind = F.get(F.lit([rule.kind for rule in self._rules]), rule_index)
        finding = F.struct(
            "start",
            rule_index.alias("rule"),
            "end",
            kind.alias("kind"),
            "first_byte",
            "end_byte",
        )
        current_findings = self.table("findings").filter(rule_index >= 0)
        return scratch_table(
            current_findings.groupBy("blob_id").agg(
                F.sort_array(F.collect_list(finding)).alias("findings")
            )
        )


def scan_versions(
    versions: DataFrame, cache: ScanCache, path: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``path``, ``blob_id`` and ``findings`` for every input row, including duplicates and null paths.

    Findings are sorted by ``start``, then by ``rule`` index. ``start`` and ``end`` are the match's code point offsets;
    ``first_byte`` and ``end_byte`` are the secret's UTF-8 byte offsets. Null or empty text has no findings.
    """
    joined = cache.update(versions, path).join(
        broadcast_if_small(cache.findings()), "blob_id", "left"
    )
    return joined.select(
        *path,
        "blob_id",
        F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA)).alias("findings"),
    )


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    # With starts and ends sorted independently, a gap is outside all secrets iff the n-th end precedes the next start.
    ends = F.array_prepend(F.sort_array(findings["end_byte"]), 0)
    starts = F.array_append(F.sort_array(findings["first_byte"]), F.octet_length(text))
    gaps = F.arrays_zip(ends.alias("first"), starts.alias("end"))
    clean_spans = F.filter(
        gaps,
        lambda gap, i: (gap["first"] < gap["end"]) | (i == 0) | (i == F.size(findings)),
    )

    def join_clean_spans(text_bytes: Column) -> Column:
        segments = F.transform(
            clean_spans,
            lambda span: F.substring(
                text_bytes, span["first"] + 1, span["end"] - span["first"]
            ),
        )
        return F.array_join(segments.cast("array<string>"), placeholder)

    # Cast to binary once. Slicing by code point would rescan the text from the start for every secret.
    return F.transform(F.array(text.cast("binary")), join_clean_spans)[0]


def redact_secrets(
    versions: DataFrame,
    cache: ScanCache,
    path: Sequence[str] = ("doc_id",),
    placeholder: str = REDACTED,
) -> DataFrame:
    """Replace each secret with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent secrets share one placeholder. Nulls and texts without findings are unchanged. In redacted
    texts, invalid UTF-8 bytes become U+FFFD, matching the input the regexes ran against.
    """
    cache.update(versions, path)
    blob_id_col = unique_column_name(versions, "blob_id")
    findings_col = unique_column_name(versions, "findings")
    findings_df = cache.findings().toDF(blob_id_col, findings_col)
    candidates_df, clean_df = split_by_bloom_filter(
        versions, blob_id(), findings_df.select(blob_id_col)
    )
    utf8_text = F.make_valid_utf8(text_or_empty())
    redacted = F.when(
        F.col(findings_col).isNotNull(),
        _redact_text(utf8_text, F.col(findings_col), placeholder),
    )
    return (
        candidates_df.join(
            broadcast_if_small(findings_df), blob_id() == F.col(blob_id_col), "left"
        )
        .withColumn("text", redacted.otherwise(F.col("text")))
        .drop(blob_id_col, findings_col)
        .union(clean_df)
    )
