"""Tests that cached secret scanning matches Python's regex engine. All credentials here are fake."""

from __future__ import annotations

import re

from beatbook.llm.secrets import BASE_RULES, DEFAULT_RULES, SecretRule, SecretScanCache
from tests.helpers import bag, create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_ids,
    with_conflicting_columns,
)

FILE_VERSIONS_SCHEMA = "path string, commit int, text string"


def brute_force_secret_spans(text) -> tuple:
    findings = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(findings))


def test_code_point_offsets_are_correct_for_edge_case_long_and_duplicate_rows(
    spark, tmp_path
):
    secrets = [
        "😀 PassWord = 'made-up' token=short",
        f"AKIA{'X' * 15} AKIA{'X' * 16}",
        f"api_key:{'ab' * 12} {'c' * 23}",
    ]
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *secrets,
            *secrets,
            "db://nobody:made-up@db.test",
            "é secret=made-up\n" * 3000,
        ]
    )
    rows += [rows[-3], (None, secrets[0]), (rows[0][0], secrets[1])]
    scanned_df = SecretScanCache(spark, str(tmp_path / "ledger")).scan(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = (
        (row.doc_id, row.blob, tuple(map(tuple, row.secrets)))
        for row in scanned_df.collect()
    )
    assert bag(actual) == bag(
        (doc_id, "blob", brute_force_secret_spans(text)) for doc_id, text in rows
    )


def test_scans_only_uncached_blob_rule_pairs_and_reports_findings_for_every_path(
    spark, tmp_path
):
    cache_path = str(tmp_path / "ledger")
    key_cols = ["path", "commit"]
    history_df = create_df(
        spark,
        FILE_VERSIONS_SCHEMA,
        [("a", 1, "pin 1234"), ("b", 1, "pin 1234"), ("a", 2, "pin 12")],
    )
    cache = SecretScanCache(spark, cache_path, [*BASE_RULES, SecretRule("pin", r"\d+")])
    assert [
        cache.record(versions_df, key_cols)
        for versions_df in (history_df.filter("commit = 1"), history_df, history_df)
    ] == [4, 4, 0]

    stricter_cache = SecretScanCache(
        spark, cache_path, [*BASE_RULES, SecretRule("pin", r"\d{4}")]
    )
    assert stricter_cache.record(history_df, key_cols) == 2
    findings_df = stricter_cache.scan(history_df, key_cols).selectExpr(
        *key_cols, "inline(secrets)"
    )
    assert bag(findings_df) == bag([("a", 1, "pin", 4, 8), ("b", 1, "pin", 4, 8)])


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        SecretScanCache(spark, str(tmp_path / "ledger"))
        .scan(create_documents_df(spark, []))
        .collect()
        == []
    )
