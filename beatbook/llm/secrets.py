"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each distinct text is a *blob*, identified by its SHA-256. A cache records which blobs have been scanned with which
rule versions, along with the findings. A run scans only the (blob, rule version) pairs missing from the cache, then
joins the cached findings back to every row with that blob. A new commit therefore scans only its new content, and a
rule change reruns only that rule. Only built-in Spark functions are used, and the cache stores offsets, never the
secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from beatbook.llm.corpus import temp_column_name, text_or_empty, working_steps
from beatbook.operators.joins import join_lookup
from beatbook.runtime.files import FileSystem
from beatbook.runtime.scratch import materialise


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a Java regular expression.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The finding covers the whole
    match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

_SCAN_CACHE_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"
_SECRETS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


class SecretScanCache:
    """An append-only Parquet cache of scan results. Rows are self-contained, so runs are safe to interrupt or retry."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("A scan needs at least one rule")
        self._spark = spark
        self._path = path
        self._rules = tuple(dict.fromkeys(rules))

    def scan(self, versions: DataFrame, key: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Add a ``secrets`` column to ``versions``, listing ``kind, start, end`` for each finding in ``text``.

        Offsets are zero-based code points, with an exclusive end. Findings are sorted by start, then by rule order.
        ``key`` lists the columns that identify a file version, such as a path and a commit.

        Null and empty texts have no findings. Keys may be null or duplicated; every row is returned. An empty table
        gives an empty result. An existing ``secrets`` column is replaced.
        """
        self.record(versions, key)
        blob_col = temp_column_name("blob")
        secrets_col = temp_column_name("secrets")
        secrets = materialise(self._secrets_by_blob()).toDF(blob_col, secrets_col)
        joined = join_lookup(
            versions.withColumn(blob_col, _content_hash()), secrets, [blob_col], "left"
        )
        return joined.withColumn(
            "secrets", coalesce(secrets_col, array().cast(_SECRETS_TYPE))
        ).drop(blob_col, secrets_col)

    def record(self, versions: DataFrame, key: Sequence[str] = ("doc_id",)) -> int:
        """Scan the uncached (blob, rule) pairs, append the results to the cache and return the number of pairs."""
        # Read each new blob from one representative row, so duplicates are neither scanned nor shuffled together.
        contents = versions.select(
            xxhash64(*key).alias("holder"),
            _content_hash().alias("blob"),
            text_or_empty().alias("text"),
        )
        with working_steps(self._spark) as scratch:
            pending = scratch.materialise(
                self._unseen(
                    contents.groupBy("blob").agg(F.min("holder").alias("holder"))
                )
            )
            num_pairs = pending.agg(F.sum(size("rules"))).first()[0] or 0
            if num_pairs:
                findings = self._findings(contents.join(pending, ["blob", "holder"]))
                entries = pending.join(findings, "blob", "left").select(
                    "blob", "rules", "findings"
                )
                entries.write.mode("append").parquet(self._path)
        return num_pairs

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` applied and their ``findings``."""
        if not FileSystem(self._spark, self._path).exists(self._path):
            null_entry = lit(None).cast(f"struct<{_SCAN_CACHE_SCHEMA}>")
            return self._spark.range(0).select(null_entry.alias("row")).select("row.*")
        return self._spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self._path)

    def _rule_versions(self) -> Column:
        return array(*[lit(rule.version) for rule in self._rules])

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, each with its pending ``rules``."""
        cached = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        rules = coalesce(
            array_except(self._rule_versions(), "seen"), self._rule_versions()
        )
        return (
            blobs.join(cached, "blob", "left")
            .select("blob", "holder", rules.alias("rules"))
            .filter("size(rules) > 0")
        )

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Apply each blob's ``rules`` to its ``text``.

        Spark's regex functions do not return match offsets, so each end offset is computed as a running sum of the
        lengths of the matches and the gaps before them.
        """
        matches = blobs.select(
            "blob", inline(concat(*[_matches(rule) for rule in self._rules]))
        )
        # A blob is scanned twice only if its representative row is duplicated.
        matches = matches.repartition("blob").distinct()
        window = (
            Window.partitionBy("blob", "rule")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = matches.withColumn(
            "end", F.sum(col("gap") + col("length")).over(window)
        ).filter("counts")
        finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
        return with_offsets.groupBy("blob").agg(collect_list(finding).alias("findings"))

    def _secrets_by_blob(self) -> DataFrame:
        """Return the cached findings of the current rules, grouped by blob. Blobs without findings are omitted."""
        rule_pos = array_position(self._rule_versions(), col("rule")).cast("int")
        current = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("number", rule_pos)
            .filter("number > 0")
        )
        kinds = array(*[lit(rule.kind) for rule in self._rules])
        sorted_findings = sort_array(collect_set(struct("start", "number", "end")))
        secrets = transform(
            sorted_findings,
            lambda finding: struct(
                element_at(kinds, finding.number), finding.start, finding.end
            ),
        )
        return current.groupBy("blob").agg(secrets.cast(_SECRETS_TYPE).alias("secrets"))


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _matches(rule: SecretRule) -> Column:
    """Return a rule's matches in order, with match and preceding gap lengths. Empty if the rule is not pending."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = transform(
        F.filter(parts, lambda part: part.match.isNotNull()),
        lambda part, index: struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part.gap).alias("gap"),
            length(part.match).alias("length"),
            (length(part.value) >= rule.min_length).alias("counts"),
        ),
    )
    is_pending = array_contains("rules", rule.version)
    return when(is_pending & col("text").rlike(rule.pattern), matches).otherwise(
        array()
    )
