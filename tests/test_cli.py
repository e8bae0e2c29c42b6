"""End-to-end CLI tests, from JSON input files to CSV output and SQL queries."""

import json
from pathlib import Path

import pytest

from recordlake.cli import main
from tests.scenario import FIRST_CURSOR, SECOND_CURSOR, make_titled_record
from tests.support import make_record_link, make_record_path, make_record


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(name: str, *arguments) -> str:
        main([name, "--data-dir", str(tmp_path / "data"), *map(str, arguments)], spark)
        return capsys.readouterr().out

    return run_command


def save(path: Path, document) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(document))


def test_full_then_delta_refresh_from_local_checkout(run, tmp_path):
    records_dir = tmp_path / "tree"
    log = tmp_path / "log.json"
    catalog = tmp_path / "catalog.json"
    input_args = ["--records", records_dir, "--change-log", log, "--catalog", catalog]
    save(
        records_dir / make_record_path("CVE-2020-1"),
        make_titled_record("CVE-2020-1", "old"),
    )
    save(log, [{"fetchTime": FIRST_CURSOR}])
    save(
        catalog,
        {"vulnerabilities": [{"cveID": "CVE-2024-1", "dateAdded": "2026-09-02"}]},
    )
    assert "**full** · +1 / ~0 / -0" in run("refresh", *input_args, "--bands", "2021")

    item = {"cveId": "CVE-2024-1", "githubLink": make_record_link("CVE-2024-1")}
    save(
        records_dir / make_record_path("CVE-2024-1"),
        make_titled_record("CVE-2024-1", "brand new"),
    )
    save(
        log, [{"fetchTime": SECOND_CURSOR, "new": [item]}, {"fetchTime": FIRST_CURSOR}]
    )
    assert "**delta** · +1 / ~0 / -0 · 2 total rows" in run("refresh", *input_args)

    files = [Path(line) for line in run("files").splitlines()]
    assert [file.name.split(".")[0] for file in files] == [
        "cve_2021_and_before",
        "cve_2022_to_now",
    ]
    assert "CVE-2024-1,,,,brand new,,,,,,,1,2026-09-02," in files[1].read_text()
    query = """SELECT title, (SELECT count(*) FROM runs) FROM cves JOIN changes USING (cve_id)
        WHERE cisa_kev = 1 AND kev_date_added > DATE '2026-01-01'"""
    assert "|brand new|2 " in run("sql", query)

    run("export", "--target", tmp_path / "plain")
    exported = sorted((tmp_path / "plain").glob("shards/*.csv"))
    assert [file.read_text() for file in exported] == [
        file.read_text() for file in files
    ]
    assert "**Total rows:** 2 " in run("import", "--source", tmp_path / "plain")


def test_follow_search_and_export_whole_shards(run, tmp_path):
    records_dir = tmp_path / "tree"
    log = tmp_path / "log.json"
    gate_record = make_record("CVE-2020-1", cna={"affected": [{"product": "Gate"}]})
    save(records_dir / make_record_path("CVE-2020-1"), gate_record)
    save(log, [{"fetchTime": FIRST_CURSOR}])
    run("land", "--change-log", log)
    assert "**Total rows:** 1 " in run(
        "follow", "--records", records_dir, "--no-catalog"
    )
    run("index")
    assert run("search", "--name", "gate") == "CVE-2020-1\n"
    assert json.loads(run("show", "CVE-2020-1", "CVE-2020-2"))["products"] == "Gate"
    run("export", "--target", tmp_path / "plain", "--whole-shards", "--no-verify")
    assert [file.name for file in tmp_path.glob("plain/shards/*")] == [
        "cve_2022_and_before.csv"
    ]


def test_refresh_requires_catalog_or_explicit_opt_out(run):
    with pytest.raises(SystemExit):
        run("refresh")
