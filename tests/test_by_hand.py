"""Tests for analytics queries on small synthetic inputs with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from recordlake.analytics import queries as analytics
from recordlake.analytics.impact import compute_installation_impact
from recordlake.columns import CHANGE_COLUMNS
from recordlake.operators.merge import compute_shard_turnover
from recordlake.plans import queries as plans
from tests.support import (
    MID,
    NEW,
    OLD,
    to_row_multiset,
    make_log_batch,
    catalog,
    make_fetch,
    make_df,
    make_record_link,
    make_record,
    record_file,
    make_score_metric,
    stored_row,
    write_tables,
)

A, B, C, D, E, G = (f"CVE-2024-{number}" for number in range(1, 7))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query, asserts its rows are unique and returns them as a set."""

    def run_query(query, *columns: str, **tables) -> set[tuple]:
        row_counts = to_row_multiset(
            query(spark, write_tables(tmp_path, tables))
            .select(*columns or "*")
            .toArrow()
        )
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_query


def row(cve_id: str, score: str = "", kev: str = "0", day: str = "", **cells) -> dict:
    return stored_row(
        cve_id, cvss_base_score=score, cisa_kev=kev, date_published=day, **cells
    )


def cpes(*versions: str, product: str = "acme:tool") -> str:
    return " | ".join(f"cpe:2.3:a:{product}:{version}" for version in versions)


def make_installation(install_id: int, asset_id: int | None, cpe: str | None) -> dict:
    return {"install_id": install_id, "asset_id": asset_id, "cpe": cpe}


def changes(*rows: tuple) -> list[dict]:
    return [
        dict(zip(CHANGE_COLUMNS, (cve_id, change_type, "", MID, run_utc)))
        for cve_id, change_type, run_utc in rows
    ]


def test_inventory_matching(run):
    tables = {
        "shard_rows": [
            row(A, "5.0", "1", cpes=cpes("1", "*")),
            row(B, "9.8", cpes=cpes("1", product="ACME:Tool")),
            row(C, "11", cpes=cpes("2")),
            row(D, "7", cpes=cpes("2", "3")),
        ],
        "asset_software": [
            *[make_installation(1, 10, cpes("1"))] * 2,
            make_installation(2, 10, cpes("*")),
            make_installation(3, None, cpes("9")),
            make_installation(4, 20, cpes("1", product="acme:other")),
            make_installation(5, 20, "cpe:/a:acme:tool:1"),
            make_installation(6, 20, None),
        ],
    }
    assert run(analytics.installed_cpe_exposure, **tables) == {
        (1, 10, True, 2, 1, 9.8),
        (2, 10, True, 4, 1, 9.8),
        (3, None, True, 1, 1, 5.0),
        (4, 20, True, 0, 0, None),
        (5, 20, False, 0, 0, None),
        (6, 20, False, 0, 0, None),
    }
    assert run(analytics.asset_patch_first, **tables) == {
        (10, 1, A, True, 5.0),
        (10, 2, B, False, 9.8),
        (10, 3, D, False, 7.0),
    }
    counts = run(analytics.record_install_counts, "cve_id", "install_count", **tables)
    assert counts == {(A, 3), (B, 2), (C, 1), (D, 1)}


def test_computes_change_impact_per_installed_version(spark):
    before = [
        row(A, "9", cpes=cpes("1")),
        row(C, cpes=cpes("*")),
        row(D, cpes=cpes("3")),
    ]
    after = [
        row(A, "9", cpes=cpes("*")),
        row(B, "5", cpes=cpes("*")),
        row(C, cpes=cpes("2")),
    ]
    after += [row(D, kev="1", cpes=cpes("3"))]
    inventory = [
        make_installation(n, None, cpes(version)) for n, version in enumerate("*1234")
    ]
    impact_df = compute_installation_impact(
        make_df(
            spark,
            "asset_software",
            [*inventory, *inventory, make_installation(9, 1, None)],
        ),
        *(make_df(spark, "shard_rows", rows) for rows in (before, after)),
    )
    assert sorted(impact_df.drop("asset_id").collect()) == [
        (0, 1, 0, 1, D),
        (1, 1, 1, 0, B),
        (2, 2, 0, 0, A),
        (3, 2, 1, 1, D),
        (4, 2, 1, 0, A),
    ]


def test_filters_and_ranks_exploited_records(run):
    rows = [
        row(A, "9.0", "1", "2024-01-01", kev_date_added="2025-02-01"),
        row(B, "11", "1", "2024-01-01"),
        row(C, "9.8", "1", "2024-13-45", kev_date_added="2025-01-01"),
        row(D, "8.9", "1", "2025-01-01", kev_date_added="2025-02-01"),
        row(E, "10", "1", "2023-12-31"),
        row(G, "10", "0", "2025-01-01", kev_date_added="2020-01-01"),
    ]
    critical = run(analytics.exploited_critical, "row_no", "cve_id", shard_rows=rows)
    assert critical == set(enumerate([C, A, B], start=1))
    by_date = run(
        analytics.exploited_by_date_added, "row_no", "cve_id", shard_rows=rows
    )
    assert by_date == set(enumerate([C, A, D, B, E], start=1))


def test_search_queries(run):
    gateway = cpes("1", product="Brindlewick_Systems:tessolane_gateway")
    rows = [
        row(
            A,
            cwe_ids_all="CWE-1 | CWE-416",
            vendors="Quorvath",
            products="x | TESSOLANE gateway",
        ),
        row(
            B,
            cwe_ids_all="CWE-4160",
            vendors="Quorvath",
            cpes=gateway,
            cvss_source="cisa-adp",
        ),
        row(
            C,
            cwe_ids_all="CWE-416",
            vendors="quorvath",
            products="Tessolane Gateway Lite",
        ),
        row(D, "7.5", cvss_source="cna", assigner_short_name="acme"),
    ]
    actual = run(
        analytics.search_weakness_vendor, "cve_id", "exact_match", shard_rows=rows
    )
    assert actual == {(A, True), (B, False)}
    actual = run(
        analytics.records_for_product, "cve_id", "by_name", "by_cpe", shard_rows=rows
    )
    assert actual == {(A, True, False), (B, False, True)}
    kev_rows = catalog(dict.fromkeys([B, C, D, E, ""]))
    columns = "cve_id", "in_dataset", "cvss_base_score", "scored_by"
    assert run(
        analytics.score_provenance, *columns, shard_rows=rows, kev_catalog=kev_rows
    ) == {
        (B, True, "", "CISA-ADP"),
        (C, True, "", None),
        (D, True, "7.5", "acme"),
        (E, False, None, None),
    }


def test_summaries_by_year(run):
    cwe_ids = " | ".join(f"CWE-{number}" for number in range(1, 12))
    rows = [
        row(
            A,
            "3.9",
            "1",
            "2024-01-10",
            cwe_ids_all=cwe_ids,
            kev_date_added="2024-01-05",
        ),
        row(
            B,
            "4",
            "1",
            "2024-01-01",
            cwe_ids_all="CWE-9 | CWE-9",
            kev_date_added="2024-01-31",
        ),
        row(C, "7.0", "1", "2024-03-01", kev_date_added="soon"),
        row(D, "9", "0", "2024-03-01", kev_date_added="2024-03-02"),
        row(E, "0", "1", "2025-01-01", kev_date_added="2025-02-01"),
        row(G, "10.1", "0", "2024-02-30", cwe_ids_all="CWE-8"),
        row("no year", "5"),
    ]
    tied_cwes = enumerate([1, 10, 11, 2, 3, 4, 5, 6, 7], start=2)
    assert run(analytics.top_weaknesses_by_year, shard_rows=rows) == {
        (2024, 1, "CWE-9", 2, 0.5),
        *((2024, rank, f"CWE-{n}", 1, 0.25) for rank, n in tied_cwes),
    }
    assert run(analytics.severity_by_year, shard_rows=rows) == {
        *((2024, severity, 1, 1) for severity in ("Low", "Medium", "High")),
        (2024, "Critical", 1, 0),
        (2024, "Unrated", 2, 1),
    }
    assert run(analytics.time_to_exploitation, shard_rows=rows) == {
        (2024, 2, -5, 12.5, 30, 2),
        (2025, 1, 31, 31.0, 31, 0),
    }


def test_summaries_by_vendor_and_assigner(run):
    products = [f"p{number}" for number in range(52)]
    enrichment = {
        "cwe_ids_all": "CWE-1",
        "cpes": "x",
        "cvss_source": "cna",
        "ssvc_automatable": "no",
    }
    rows = [
        row(
            "CVE-2024-10",
            "9",
            "1",
            "2024-01-31",
            vendors="Acme | ACME",
            products="b | a",
            **enrichment,
        ),
        row(
            B,
            "0",
            "0",
            "2024-12-01",
            vendors="Acme",
            products="c | b",
            cvss_source="cisa-adp",
        ),
        row(C, "99", "0", "2025-01-01", vendors="Big", products=" | ".join(products)),
        row(D, day="2025-01-20"),
        row(E, day="never", vendors="Idle", assigner_short_name="other"),
    ]
    assert run(analytics.vendor_risk_summary, shard_rows=rows) == {
        ("acme", 2, 1, 1, 4.5, date(2024, 1, 31), date(2024, 12, 1)),
        ("big", 1, 0, 0, None, date(2025, 1, 1), date(2025, 1, 1)),
        ("idle", 1, 0, 0, None, None, None),
    }
    assert run(analytics.vendor_product_lists, shard_rows=rows) == {
        ("Acme", 3, "c | b | a"),
        ("ACME", 2, "b | a"),
        ("Big", 52, " | ".join([*products[:50], "…(+2)"])),
        ("Idle", 0, ""),
    }
    assert run(analytics.assigner_completeness, shard_rows=rows) == {
        ("", 4, 1, 1, 1, 3, 1, 1, 0.25),
        ("other", 1, 0, 0, 0, 1, 0, 0, 0.0),
    }
    assert run(analytics.monthly_publication_trend, shard_rows=rows) == {
        ("", date(2024, 1, 1), 1, 1, 1),
        ("", date(2024, 12, 1), 1, 2, 2),
        ("", date(2025, 1, 1), 2, 3, 4),
    }


def test_run_log_and_change_log_audits(run):
    lines = [
        "- 2026-03-01 · **delta** · +1 / ~0 / -0 · 5 total rows",
        "- 2026-03-02 · **full** · +999 / ~0 / -0 · 1,000 total rows",
        "a remark",
        "- 2026-03-02 · **full** · +1000 / ~0 / -0 · 1,000 total rows",
        "- 2026-03-03 · **delta** · +2 / ~0 / -1 · 1,001 total rows",
        "- 2026-03-04 · **delta** · +0 / ~2 / -0 · 1,002 total rows",
        "- 2026-03-05 · **delta** · +0 / ~9 / -0 · 1,002 total rows (per-row log suppressed)",
    ]
    log = [{"line_no": number, "line_text": text} for number, text in enumerate(lines)]
    change_rows = changes(
        *[(A, "added", "2026-03-03T07")] * 2,
        (A, "added", "2026-03-03T09"),
        (B, "removed", "2026-03-03T07"),
        (A, "updated", "2026-03-04T07"),
        (A, "Added", "2026-03-06T07"),
    )
    columns = "line_no", "total_rows", "suppressed", "total_ok", "full_streak"
    assert run(analytics.run_log_audit, *columns, run_log=log) == {
        (0, 5, False, None, 0),
        (1, 1000, False, False, 1),
        (3, 1000, False, True, 2),
        (4, 1001, False, True, 0),
        (5, 1002, False, False, 0),
        (6, 1002, True, True, 0),
    }
    assert run(
        analytics.change_log_reconcile, run_log=log, change_rows=change_rows
    ) == {
        ("2026-03-01", 1, 0, 0, 0, 0, 0, "no_file"),
        ("2026-03-02", 1000, 0, 0, 0, 0, 0, "not_itemized"),
        ("2026-03-03", 2, 0, 1, 2, 0, 1, "match"),
        ("2026-03-04", 0, 2, 0, 0, 1, 0, "mismatch"),
        ("2026-03-05", 0, 9, 0, 0, 0, 0, "not_itemized"),
        ("2026-03-06", None, None, None, 0, 0, 0, "no_log"),
    }
    assert run(analytics.changes_by_day, change_rows=change_rows) == {
        ("2026-03-03", MID, 2, 0, 1, 1),
        ("2026-03-04", MID, 0, 1, 0, 0),
        ("2026-03-06", MID, 0, 0, 0, 0),
    }


def test_links_between_records_and_between_vendors(run):
    def make_rejected(cve_id: str, *replaced_by: str) -> dict:
        return record_file(
            make_record(cve_id, "REJECTED", {"replacedBy": list(replaced_by)})
        )

    files = [
        make_rejected(A, "", B, G),
        make_rejected(B, C),
        make_rejected(C, A),
        make_rejected(D, D),
        make_rejected(E, "x"),
    ]
    files += [make_rejected(G), record_file(make_record(C), "cves/2000/CVE-copy.json")]
    assert run(analytics.resolve_replaced_ids, record_files=files) == {
        (A, "published", C, 2),
        (B, "published", C, 1),
        (D, "ring", None, None),
        (E, "unknown", "x", 1),
        (G, "dead_end", G, 0),
    }
    rows = [
        row(A, description_en=f"x{B}, {B} and {A}", vendors="B | c"),
        row(B, description_en=A, vendors="C | d"),
        row(C, description_en=f"({B})", vendors="d"),
        row(D, description_en=f"{A}0 {B.lower()} {E}", vendors="a | A"),
    ]
    groups = run(analytics.related_record_groups, shard_rows=rows)
    assert groups == {(A, A, 3, 1), (B, A, 3, 2), (C, A, 3, 1)}
    clusters = run(analytics.vendor_clusters, shard_rows=rows)
    assert clusters == {("a", "a", 1, 1), *((vendor, "b", 3, 3) for vendor in "bcd")}


def test_reverting_to_previous_values_creates_new_version(run):
    def make_scored_fetch(fetch_id: int, hour: int, score: float, **overrides) -> dict:
        body = make_record(A, cna={"metrics": [make_score_metric("cvssV3_1", score)]})
        return make_fetch(fetch_id, body, f"2026-09-02T{hour:02d}:00:00", **overrides)

    fetches = [
        make_scored_fetch(9, 1, 5),
        make_scored_fetch(9, 1, 5),
        make_scored_fetch(2, 2, 5),
        make_scored_fetch(3, 3, 5.0),
        make_scored_fetch(4, 3, 5),
    ]
    one_am = datetime(2026, 9, 2, 1)
    three_am = datetime(2026, 9, 2, 3)
    assert run(
        plans.record_history,
        record_fetches=[*fetches, make_scored_fetch(5, 4, 9, http_status=500)],
    ) == {
        (A, 1, "PUBLISHED", "5", "", one_am, three_am, 2),
        (A, 2, "PUBLISHED", "5.0", "", three_am, three_am, 1),
        (A, 3, "PUBLISHED", "5", "", three_am, None, 1),
    }


def test_diffs_between_dataset_versions(spark, run):
    updated_record = make_record(
        A, cna={"title": "New", "metrics": [make_score_metric("cvssV3_1", 10.0)]}
    )
    stored = [
        row(A, "10", title="new", cvss_version="3.1", cvss_source="cna", shard=OLD),
        row(B),
        row(C),
    ]
    files = list(map(record_file, [updated_record, make_record(B), make_record(D)]))
    assert run(plans.dataset_drift, shard_rows=stored, record_files=files) == {
        (A, "differs", "title | cvss_base_score | shard"),
        (C, "extra", ""),
        (D, "missing", ""),
    }
    assert run(
        plans.delta_column_changes,
        shard_rows=stored,
        delta_log=[make_log_batch(1, "now", updated=[A, B, D])],
        record_fetches=[
            make_fetch(1, updated_record),
            make_fetch(2, make_record(B)),
            make_fetch(3, make_record(D)),
        ],
        kev_catalog=catalog({C: None}),
    ) == {
        (A, "title", "new", "New"),
        (A, "cvss_base_score", "10", "10.0"),
        (C, "cisa_kev", "0", "1"),
    }

    after = [row(A), row(B), row(D, shard=NEW)]
    turnover_df = compute_shard_turnover(
        *(make_df(spark, "shard_rows", rows) for rows in (stored, after))
    )
    assert sorted(turnover_df.collect()) == [
        (OLD, 1, 0, 0, 1),
        (MID, 2, 2, 1, 1),
        (NEW, 0, 1, 1, 0),
    ]


def test_data_quality_checks_and_type_casts(run):
    rows = [
        row(
            A,
            "10",
            "1",
            "2024-02-29",
            description_en="sound",
            vendors="b |  | a | b | …(+2)",
        ),
        row(B, "10.1", "x", "2024-02-02", date_updated="2024-02-01", shard=OLD),
        row(
            "CVE-24-1x",
            "",
            "0",
            "2024-01-01",
            date_updated="2023-02-29",
            description_en="x",
            shard=OLD,
        ),
    ]
    actual = run(
        analytics.dataset_quality_checks,
        "cve_id",
        "problem",
        shard_rows=rows,
        kev_snapshot=[{"cve_id": A}],
    )
    b_problems = [
        "wrong_shard",
        "updated_before_published",
        "bad_score",
        "no_description",
        "stale_kev_flag",
    ]
    assert actual == {
        ("CVE-24-1x", "malformed_id"),
        ("CVE-24-1x", "bad_date"),
        *((B, problem) for problem in b_problems),
    }
    columns = "cvss_base_score", "cisa_kev", "vendors", "date_updated", "last_changed"
    assert run(plans.typed_dataset, *columns, shard_rows=rows) == {
        (10.0, 1, ("b", "a"), None, date(2024, 2, 29)),
        (10.1, None, (), date(2024, 2, 1), date(2024, 2, 1)),
        (None, 0, (), None, None),
    }


def test_suggests_missing_cpes_by_majority_vote(run):
    vendor_product = {"vendors": "Acme", "products": "Tool"}
    rows = [
        row(A, cpes=cpes("1", "2"), **vendor_product),
        row(B, cpes=cpes("1"), **vendor_product),
    ]
    rows += [row(C, cpes=cpes("1", product="acme:kit"), **vendor_product)]
    rows += [
        row(D, vendors="ACME", products="tool | new"),
        row(E, vendors="Acme | x", products="Tool"),
    ]
    assert run(analytics.suggest_missing_cpes, shard_rows=rows) == {
        (D, "acme", "tool", "acme:tool", 2, 0.666666667)
    }


def test_upstream_errors_and_fetch_latency(run):
    ten_am = "2026-09-02T10:00:00Z"
    eleven_am = "2026-09-02T11:00:00Z"
    errors = [{"cve_id": cve_id, "message": " timed\nout"} for cve_id in (A, B, None)]
    log = [
        make_log_batch(1, ten_am, new=[A, B, C]) | {"error_items": errors},
        make_log_batch(2, eleven_am, updated=[A]),
    ]
    assert run(analytics.upstream_error_summary, delta_log=log) == {
        ("timed out", 3, 1, ten_am, ten_am)
    }
    fetches = [
        make_fetch(1, make_record(A), "2026-09-02T11:30:59"),
        make_fetch(2, make_record(B), "2026-09-02T10:00:00"),
        make_fetch(3, make_record(C), "2026-09-02T09:59:00"),
        make_fetch(4, make_record(C), "2026-09-02T10:01:00", http_status=500),
    ]
    actual = run(analytics.fetch_latency_by_day, delta_log=log, record_fetches=fetches)
    assert actual == {(date(2026, 9, 2), 4, 1, 30.0, 90)}


def test_merges_reference_links_across_containers(run):
    def make_references(*references) -> dict:
        return {"references": list(references)}

    cna = make_references(
        {"url": " u1\n", "tags": ["patch", ""]}, "junk", {"url": "u1"}, {"url": " "}
    )
    adp = [
        make_references({"url": "u1", "tags": [" a  b", "patch"]}),
        "junk",
        make_references({"url": "U1"}),
    ]
    outdated = record_file(
        make_record(A, cna=make_references({"url": "old"})), "cves/2000/CVE-copy.json"
    )
    files = [
        record_file(make_record(A, cna=cna, adp=adp)),
        outdated,
        record_file(make_record(B, "REJECTED", cna)),
    ]
    assert run(plans.reference_links, record_files=files) == {
        (A, "u1", True, 2, "a b | patch"),
        (A, "U1", False, 1, ""),
    }


def test_second_delta_retries_all_failed_ids(run):
    moved_link_batch = make_log_batch(1, "2") | {
        "new_items": [{"cve_id": B, "record_link": "moved"}]
    }
    actual = run(
        plans.delta_retry_failed_fetches,
        *("cve_id", "record_link", "retried", "outcome", "shard", "total_rows"),
        shard_rows=[row(B), row(C), row(E)],
        run_states=[
            {"state_no": 1, "body": json.dumps({"last_processed_fetchTime": "0"})}
        ],
        delta_log=[make_log_batch(1, "1", updated=[A, B, C, D, "CVE-X-1"])],
        record_fetches=[
            make_fetch(1, make_record(D)),
            make_fetch(2, make_record("CVE-X-1")),
        ],
        next_log=[
            moved_link_batch,
            make_log_batch(2, "2", updated=[E, G]),
            make_log_batch(3, "1", updated=[D]),
        ],
        next_fetches=[
            make_fetch(1, make_record(A)),
            make_fetch(2, make_record(B, "REJECTED"), record_link="moved"),
            *(
                make_fetch(number, make_record(cve_id))
                for number, cve_id in enumerate([B, E], start=3)
            ),
            *(
                make_fetch(number, make_record(cve_id, "REJECTED"))
                for number, cve_id in enumerate([D, G], start=5)
            ),
        ],
    )
    assert actual == {
        (A, make_record_link(A), True, "added", MID, 4),
        (B, "moved", True, "removed", None, 4),
        (C, make_record_link(C), True, "failed", MID, 4),
        ("CVE-X-1", make_record_link("CVE-X-1"), True, "failed", None, 4),
        (E, make_record_link(E), False, "updated", MID, 4),
        (G, make_record_link(G), False, "ignored", None, 4),
    }
