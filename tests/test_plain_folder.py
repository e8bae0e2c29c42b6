"""Tests for importing and exporting the dataset as plain files for use with other tools."""

import csv
import io
import json
import re
import zlib
from dataclasses import replace
from pathlib import Path

import duckdb
import pytest

from recordlake.columns import CHANGE_COLUMNS, COLUMNS
from recordlake.duckdb_sql import prepend_dependencies, load_statement
from recordlake.functions.bands import Bands
from recordlake.functions.csv_text import file_stem
from recordlake.plans import queries
from recordlake.plans.maintenance import (
    export_plain,
    import_plain,
    reshard,
    compute_shard_digests,
)
from recordlake.plans.refresh import refresh
from recordlake.sinks import plain_folder
from recordlake.sinks.data_folder import RUN_LOG, DataFolder
from recordlake.sinks.plain_folder import UnmanagedFilesError, PlainFolder
from recordlake.sources.plain_folder import PlainFiles
from recordlake.sources.tables import SCHEMAS
from recordlake.state import RunState
from tests.scenario import (
    CHANGED_FETCHES,
    CHANGED_LOG,
    DAY_TWO,
    FIRST_CURSOR,
    FIRST_TREE,
    make_feeds,
)
from tests.support import (
    MID,
    NEW,
    OLD,
    assert_matches_sql,
    collect_by_id,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)
from tests.test_csv import HEADER, expected_lines

csv.field_size_limit(2**30)

WITH_CHANGE_TYPE_SQL = """-- uses: delta_refresh, delta_change_file
SELECT delta_refresh.*, coalesce(change_type, '') AS change_type
FROM delta_refresh LEFT JOIN delta_change_file USING (cve_id)
"""


def read_rows_by_glob(path: Path) -> list[tuple]:
    relation = duckdb.sql(
        f"FROM read_csv('{path}/shards/*.csv', all_varchar = true, header = true)"
    )
    return sorted(tuple(value or "" for value in row) for row in relation.fetchall())


def get_csv_mtimes(path: Path) -> dict[str, int]:
    """Return each CSV file's modification time in nanoseconds, keyed by relative path."""
    return {
        str(file.relative_to(path)): file.stat().st_mtime_ns
        for file in path.glob("*/*.csv")
    }


def test_republish_yields_current_rows_without_duplicates(spark, built, tmp_path):
    path = tmp_path / "plain"
    target = PlainFolder(spark, str(path), snapshot_piece_ids=2)
    export_plain(built, target)
    exploited = {"CVE-2020-1": "2026-01-05", "b": "1", "a": None, "c": "2", "d": "3"}
    day_two_feeds = make_feeds(
        spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES, exploited=exploited
    )
    edition = refresh(built, day_two_feeds, DAY_TWO).edition

    mtimes_before = get_csv_mtimes(path)
    assert PlainFolder(spark, str(path), snapshot_piece_ids=2).publish(edition) == 3
    written = sorted(
        name.split(".")[0]
        for name, _ in get_csv_mtimes(path).items() - mtimes_before.items()
    )
    assert written == ["changes/changes_2026-09-02", f"shards/{MID}", f"shards/{NEW}"]
    assert read_rows_by_glob(path) == sorted(edition.rows().drop("shard").collect())
    assert [file.read_bytes() for file in path.glob(f"shards/{NEW}.*")] == [HEADER]
    assert (path / "changes" / RUN_LOG).read_text() == edition.text(RUN_LOG)
    assert json.loads((path / "state.json").read_text()) == edition.state.values
    pieces = [json.loads(file.read_text()) for file in path.glob("kev_snapshot*.json")]
    assert len(pieces) == 3 and all(list(piece) == sorted(piece) for piece in pieces)
    assert sorted(cve_id for piece in pieces for cve_id in piece) == sorted(exploited)

    import_folder = DataFolder(spark, str(tmp_path / "elsewhere"))
    imported = import_plain(import_folder, PlainFiles.from_folder(spark, str(path)))
    assert dict(compute_shard_digests(imported).collect()) == dict(
        compute_shard_digests(edition).collect()
    )
    assert imported.state == edition.state
    assert sorted(imported.snapshot().collect()) == sorted(edition.snapshot().collect())

    # Deliberately corrupt the export so that verification fails.
    next(path.glob(f"shards/{OLD}.*")).write_text(",".join(COLUMNS) + "\n")
    with pytest.raises(ValueError, match=OLD):
        target.verify(edition)


def test_whole_shard_export_stays_correct_after_write_failure_and_reshard(
    spark, built, tmp_path, monkeypatch, caplog
):
    def publish_and_verify() -> list[str]:
        target = PlainFolder(spark, str(path), whole_shards=True, max_shard_bytes=50)
        edition = export_plain(built, target)
        assert read_rows_by_glob(path) == sorted(edition.rows().drop("shard").collect())
        return sorted(
            file.name for file in path.glob("shards/*") if file.read_bytes() != HEADER
        )

    def simulate_outage(*args) -> None:
        raise OSError("made-up outage")

    path = tmp_path / "plain"
    (path / "shards").mkdir(parents=True)
    (path / "shards" / "template.csv").write_bytes(HEADER)
    unmanaged_mtimes = get_csv_mtimes(path)
    assert publish_and_verify() == [f"{shard}.csv" for shard in (OLD, MID, NEW)]
    assert f"shard {MID} holds" in caplog.text

    reshard(built, replace(DAY_TWO, bands=Bands((2010,))))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(plain_folder, "write_files", simulate_outage)
        publish_and_verify()
    reshard(built, replace(DAY_TWO, bands=Bands((2022,))))
    assert publish_and_verify() == [f"{OLD}.csv", "cve_2023_to_now.csv"]
    assert unmanaged_mtimes.items() <= get_csv_mtimes(path).items()
    assert (
        PlainFolder(spark, str(path), whole_shards=True).publish(built.current()) == 0
    )


def test_conflicting_unmanaged_files_are_reported_and_not_modified(
    spark, built, tmp_path
):
    path = tmp_path / "plain"
    (path / "shards").mkdir(parents=True)
    unmanaged_files = [path / "shards" / "cve_2019_to_now.csv", path / "state.json"]
    for file in unmanaged_files:
        file.write_text("not ours")
    with pytest.raises(
        UnmanagedFilesError, match="shards/cve_2019_to_now.csv, state.json"
    ):
        export_plain(built, PlainFolder(spark, str(path)))
    contents = {file: file.read_text() for file in path.rglob("*") if file.is_file()}
    assert contents == dict.fromkeys(unmanaged_files, "not ours")


def test_sample_whole_shards_are_byte_identical_to_csv_writer_output(spark, tables_dir):
    def natural_sort_key(row: dict) -> tuple:
        id_match = re.fullmatch("[^-]*-([0-9]{1,9})-([0-9]{1,18})", row["cve_id"])
        return (
            not id_match,
            *map(int, id_match.groups() if id_match else ()),
            row["cve_id"],
        )

    refreshed = run_duckdb_query(
        tables_dir, load_statement("delta_refresh")
    ).to_pylist()
    resharded = []
    for row in refreshed:
        if year_match := re.match("[^-]*-([0-9]{1,9})(-|\\Z)", row["cve_id"]):
            band_index = sum(int(year_match[1]) > bound for bound in (2021, 2024))
            resharded.append(row | {"shard": Bands((2021, 2024)).names[band_index]})
    expected = []
    for edition, rows in enumerate(
        [read_table_rows(tables_dir, "shard_rows"), refreshed, resharded], 1
    ):
        for shard in sorted({row["shard"] for row in rows}):
            lines = expected_lines(sorted(rows, key=natural_sort_key), shard)
            content = HEADER + b"".join(lines)
            filename = f"{file_stem(shard)}.csv"
            expected.append(
                (edition, filename, len(lines), len(content), zlib.crc32(content))
            )
    assert sorted(queries.publish_named_shards(spark, tables_dir).collect()) == sorted(
        expected
    )


def test_imported_plain_files_support_delta_refresh(spark, folder, tmp_path):
    source = tmp_path / "plain"
    file_contents = {
        f"shards/{OLD}.csv": "cve_id,cisa_kev,kev_date_added\nCVE-2020-1,1,2026-01-05\n",
        f"shards/{OLD}.0100.csv": "title,cve_id\r\nloses,CVE-2020-1\r\nfirst,odd\r\nlast,odd\r\n",
        f"shards/{NEW}.csv": "cve_id,title\nCVE-2001-1,misplaced",
        f"shards/{NEW}.csv.tmp": "cve_id\nstray",
        f"shards/old/{NEW}.csv": "cve_id\nstray",
        "state.json": RunState({"operator_note": "keep me"})
        .with_cursor(FIRST_CURSOR)
        .to_json(),
        "kev_snapshot.json": json.dumps({"CVE-2020-1": {"dateAdded": "2026-01-05"}}),
        "kev_snapshot.0100.json": json.dumps(
            {"CVE-2020-1": {"dateAdded": "loses"}, "x": None}
        ),
        "kev_snapshot.0200.json": '{"CVE-2001-1": {}} cut off on purpose',
        "changes/CHANGELOG.md": "# Earlier runs",
        "changes/changes_2026-09-01.csv": ",".join(CHANGE_COLUMNS)
        + "\nx,added,,,2026-09-01T07\n",
    }
    for path, text in file_contents.items():
        (source / path).parent.mkdir(parents=True, exist_ok=True)
        (source / path).write_text(text)
    imported = import_plain(folder, PlainFiles.from_folder(spark, str(source)))
    assert collect_by_id(imported.snapshot(), "date_added") == {
        "CVE-2020-1": "2026-01-05",
        "x": None,
    }

    edition = refresh(folder, make_feeds(spark, tree=FIRST_TREE), DAY_TWO).edition
    assert collect_by_id(edition.rows(), "title", "shard") == {
        "CVE-2020-1": ("", OLD),
        "odd": ("last", OLD),
        "CVE-2001-1": ("misplaced", NEW),
    }
    assert edition.text(RUN_LOG).splitlines() == [
        "# Earlier runs",
        "- 2026-09-02 · **delta** · +0 / ~0 / -0 · 3 total rows",
    ]
    assert edition.state["operator_note"] == "keep me"
    assert list(edition.change_files()) == ["2026-09-01", "2026-09-02"]
    with pytest.raises(FileNotFoundError):
        PlainFiles.from_folder(spark, str(tmp_path / "misspelt"))


def test_sample_import_matches_delta_on_python_parsed_files(
    spark, table_dirs, tmp_path
):
    tables = {name: read_table_rows(table_dirs["sample"], name) for name in SCHEMAS}
    rows, snapshot = {}, {}
    for path, text in sorted(tuple(file.values()) for file in tables["kept_files"]):
        if shard_match := re.fullmatch(r"shards/([^./]*)[.0-9]*\.csv", path):
            for csv_row in csv.DictReader(io.StringIO(text, newline="")):
                row = {name: csv_row.get(name) or "" for name in COLUMNS}
                rows[row["cve_id"]] = row | {"shard": shard_match[1]}
        elif re.fullmatch(r"kev_snapshot[.0-9]*\.json", path):
            snapshot |= json.loads(text)
        elif path == "state.json":
            tables["run_states"] = [{"state_no": 1, "body": text}]
    tables["shard_rows"] = list(rows.values())
    tables["kev_snapshot"] = [
        {
            "cve_id": cve_id,
            "date_added": entry["dateAdded"],
            "known_ransomware_campaign_use": entry["knownRansomwareCampaignUse"],
        }
        for cve_id, entry in snapshot.items()
    ]
    actual_df = queries.import_csv_dataset(spark, table_dirs["sample"])
    assert_matches_sql(
        actual_df,
        write_tables(tmp_path, tables),
        prepend_dependencies(WITH_CHANGE_TYPE_SQL),
    )
