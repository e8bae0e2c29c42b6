"""Tests for matching installed software versions against affected version ranges."""

from random import Random

import pytest

from recordlake.analytics import queries
from recordlake.analytics.version_ranges import match_versions, find_records_for_version
from tests import plain_versions
from tests.support import (
    collect_by_id,
    make_df,
    make_record,
    record_file,
    read_table_rows,
)


def make_affected_record_file(
    cve_id: str, *versions: dict, product: str = "Tool", **entry_fields
) -> dict:
    ranges = [{"status": "affected", **version_range} for version_range in versions]
    affected = [
        {"vendor": "Acme", "product": product, "versions": ranges, **entry_fields}
    ]
    return record_file(make_record(cve_id, cna={"affected": affected}))


def make_installation(
    install_id: int, version: str | None, product: str | None = " tool "
) -> dict:
    return {
        "install_id": install_id,
        "vendor": "ACME",
        "product": product,
        "product_version": version,
    }


def counts(spark, installations, files) -> dict:
    inventory_df = make_df(spark, "asset_software", installations)
    rows = match_versions(inventory_df, make_df(spark, "record_files", files)).collect()
    assert len(rows) == len(
        {installation["install_id"] for installation in installations}
    )
    return {
        row.install_id: (
            row.confirmed_records,
            row.undecided_records,
            row.cleared_records,
        )
        for row in rows
    }


# Test cases for version 2.0: (expected verdict, version ranges, extra entry fields).
FINE = {"status": "unaffected"}
BY_DEFAULT = {"defaultStatus": "affected"}
WIDE = {"version": "1", "lessThan": "3"}
COMMITS = {"version": "9fa3c", "versionType": "git"}
VERDICT_CASES = [
    ("confirmed", [{"version": "2.0.0"}], {}),
    ("confirmed", [{"version": "2", "lessThan": "2.0.1"}], {}),
    ("confirmed", [{"version": "0", "lessThan": "", "lessThanOrEqual": "2.0"}], {}),
    ("confirmed", [{"version": "1.10", "lessThan": "*"}], {}),
    ("confirmed", [{"version": "2.0  and earlier"}], {}),
    ("confirmed", [COMMITS, {"version": "2.0"}, {"version": "abc"}], {}),
    ("confirmed", [WIDE, WIDE | FINE], {}),
    ("confirmed", [WIDE | {"changes": [{"at": "2.0.1"} | FINE, "junk"]}], {}),
    (
        "confirmed",
        [WIDE | {"changes": [{"at": "2"} | FINE, {"at": "2.0", "status": "affected"}]}],
        {},
    ),
    ("confirmed", [{"version": "3"} | FINE], BY_DEFAULT),
    ("confirmed", [{"version": "3", "lessThan": "1"} | FINE], BY_DEFAULT),
    ("confirmed", [], BY_DEFAULT),
    ("cleared", [{"version": "1", "lessThan": "2.0"}], {"defaultStatus": "unaffected"}),
    ("cleared", [{"version": "2.0-rc1 and earlier"}], {"defaultStatus": "unaffected"}),
    ("cleared", [{"version": "2"} | FINE], BY_DEFAULT),
    ("cleared", [{"version": "1.9", "lessThanOrEqual": "2.0.*"} | FINE], BY_DEFAULT),
    (
        "cleared",
        [
            WIDE
            | {"changes": [{"at": "1.5"} | FINE, {"at": "1.2", "status": "affected"}]}
        ],
        {},
    ),
    ("cleared", [], {"defaultStatus": "unaffected"}),
    ("undecided", [COMMITS], BY_DEFAULT),
    ("undecided", [{"version": "some builds"} | FINE], BY_DEFAULT),
    ("undecided", [{"version": "abc", "lessThan": "def"}, {"version": "2.0"}], {}),
    ("undecided", [WIDE | {"changes": [{"at": "spring"} | FINE]}], {}),
    ("undecided", [WIDE | {"status": "Affected"}], {}),
    ("undecided", [{"version": "1"}], {}),
    ("undecided", [], {}),
]


def test_entries_in_all_containers_match_by_name_or_cpe(spark):
    def make_entry(default_status: str, **identifiers) -> dict:
        return {
            "defaultStatus": default_status,
            **(identifiers or {"vendor": "Acme", "product": "Tool"}),
        }

    cpe = "cpe:2.3:a:acme:tool:*"
    cpe_entry = make_entry("affected", cpes=["cpe:2.3:o:ACME:tool:7"])
    applicability = {
        "cpeApplicability": [{"nodes": [{"cpeMatch": [{"criteria": cpe}]}]}]
    }
    git_only_entry = make_entry("affected") | {"versions": [COMMITS]}
    records_by_verdict = {
        "confirmed": make_record(
            cna={"affected": [make_entry("unaffected")]},
            adp=[{"affected": [cpe_entry]}],
        ),
        "cleared": make_record(
            cna={"affected": [git_only_entry, "junk", make_entry("unaffected")]}
            | applicability
        ),
        "undecided": make_record(
            cna={"affected": [make_entry("affected", vendor="Other")]} | applicability
        ),
        None: make_record(
            cna={"affected": [make_entry("affected", vendor="n/a", product="n/a")]}
        ),
    }
    for index, record in enumerate(records_by_verdict.values()):
        record["cveMetadata"]["cveId"] = f"CVE-2024-{index}"
    files = list(map(record_file, records_by_verdict.values()))
    matches_df = find_records_for_version(
        make_df(spark, "record_files", files), "Acme", "Tool", "2", cpe
    )
    assert [row.verdict for row in sorted(matches_df.collect())] == list(
        filter(None, records_by_verdict)
    )

    installations = [
        make_installation(1, "2") | {"cpe": cpe},
        make_installation(2, "2"),
    ]
    installations += [make_installation(3, "2", "n/a") | {"vendor": "n/a", "cpe": cpe}]
    assert counts(spark, installations, files) == {
        1: (1, 1, 1),
        2: (0, 0, 2),
        3: (1, 2, 0),
    }


def test_each_range_type_returns_expected_verdict(spark):
    files = [
        make_affected_record_file(f"CVE-2024-{index}", *versions, **entry_fields)
        for index, (_, versions, entry_fields) in enumerate(VERDICT_CASES)
    ]
    matches_df = find_records_for_version(
        make_df(spark, "record_files", files), "acme", "TOOL", "2.0"
    )
    assert collect_by_id(matches_df, "verdict") == {
        f"CVE-2024-{index}": case[0] for index, case in enumerate(VERDICT_CASES)
    }

    installations = [
        make_installation(1, "2.0"),
        make_installation(1, "2.0"),
        make_installation(2, "*"),
        make_installation(3, None),
    ]
    installations += [
        make_installation(4, "2.0", product="Other"),
        make_installation(5, "2.0", product=None),
    ]
    assert counts(spark, installations, files) == {
        1: (12, 7, 6),
        2: (0, 25, 0),
        3: (0, 25, 0),
        4: (0, 0, 0),
        5: (0, 0, 0),
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_running_totals_match_brute_force_comparison(spark):
    rng = Random(8)

    def generate_version() -> tuple[int, int]:
        return rng.randint(1, 3), rng.randint(0, 12)

    def choose_product() -> str:
        return rng.choice(["Hot"] * 4 + ["A", "Z"])

    def format_version(version: tuple[int, int]) -> str:
        return "{}.{}".format(*version)

    records = [
        (
            choose_product(),
            [sorted([generate_version(), generate_version()]) for _ in range(3)],
        )
        for _ in range(80)
    ]
    files = [
        make_affected_record_file(
            f"CVE-2024-{index}",
            *(
                {
                    "version": format_version(low),
                    "lessThanOrEqual": format_version(high),
                }
                for low, high in ranges
            ),
            product=product,
            defaultStatus="unaffected",
        )
        for index, (product, ranges) in enumerate(records)
    ]
    installed_versions = [(choose_product(), generate_version()) for _ in range(80)]

    def compute_expected_counts(
        product: str, version: tuple[int, int]
    ) -> tuple[int, int, int]:
        matches = [
            any(low <= version <= high for low, high in ranges)
            for record_product, ranges in records
            if record_product == product
        ]
        return sum(matches), 0, len(matches) - sum(matches)

    installations = [
        make_installation(index, format_version(version), product)
        for index, (product, version) in enumerate(installed_versions)
    ]
    assert counts(spark, installations, files) == {
        index: compute_expected_counts(*installed)
        for index, installed in enumerate(installed_versions)
    }


def test_version_range_match_returns_one_valid_row_per_installation(spark, tables_dir):
    rows = queries.asset_version_range_match(spark, tables_dir).collect()
    install_ids = {
        row["install_id"] for row in read_table_rows(tables_dir, "asset_software")
    }
    assert sorted(row.install_id for row in rows) == sorted(install_ids)
    assert min(min(row[-3:]) for row in rows) >= 0
    assert any(row.named_records for row in rows)


@pytest.mark.parametrize("version", ["2.1", "5.10.3-rc1"])
def test_sample_verdicts_match_python_reference(spark, table_dirs, version):
    sample_dir = table_dirs["sample"]
    files = read_table_rows(sample_dir, "record_files") + read_table_rows(
        sample_dir, "range_files"
    )
    product = ("quorvath", "quorvath kernel"), "cpe:2.3:o:quorvath:quorvath_kernel:*"
    verdicts = {
        cve_id: plain_versions.verdict(containers, *product, version)
        for cve_id, containers in plain_versions.published(files).items()
    }
    actual = collect_by_id(
        queries.records_for_version(spark, sample_dir, version=version), "verdict"
    )
    assert actual == {
        cve_id: verdict for cve_id, verdict in verdicts.items() if verdict
    }
    assert set(actual.values()) == {"confirmed", "cleared", "undecided"}
