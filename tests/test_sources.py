"""Tests for reading feed files in their upstream formats. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from recordlake.operators.catalog import get_catalog_date, index_catalog
from recordlake.operators.change_log import explode_announcements, sample_pending_errors
from recordlake.operators.records import scan_tree
from recordlake.operators.shard_files import deduplicate_file_rows
from recordlake.plans.options import Feeds
from recordlake.plans.rebuild import read_rejected_files
from recordlake.plans.refresh import refresh
from recordlake.runtime.bulk_files import list_files
from recordlake.runtime.files import Location
from recordlake.sources import files
from recordlake.sources.csv_blocks import read_csv_parts
from recordlake.sources.tables import SCHEMAS, empty_table
from tests.support import collect_by_id, make_df, make_record


def write(folder, contents: dict[str, str]) -> str:
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def assert_schema_matches(df, table_name: str):
    assert df.dtypes == empty_table(df.sparkSession, SCHEMAS[table_name]).dtypes


def test_record_tree_reads_whole_files_with_relative_paths(spark, tmp_path):
    contents = {
        "cves/2024/0xxx/CVE-2024-1.json": '{\n"é": 1}\r\n',
        "cves/1/a b+%/CVE-2.json": "{",
    }
    contents |= {"cves/delta.json": "[]", "cves/1/[*]/.hidden.gz": "plain"}
    root = write(tmp_path / "cves" / "my copy%", contents | {".git/config": ""})
    tree_df = files.RecordTree(spark, root + "/").read()
    assert dict(tree_df.select("file_path", "body").collect()) == contents
    assert_schema_matches(tree_df, "record_files")
    with pytest.raises(FileNotFoundError):
        files.RecordTree(spark, str(tmp_path / "misspelt")).read()


def test_every_tree_file_is_published_rejected_or_ignored(spark, folder, tmp_path):
    contents = {
        "cves/2024/0xxx/CVE-2024-1.json": json.dumps(make_record("CVE-2024-1")),
        "cves/2024/0xxx/CVE-2024-2.json": "",
        "cves/2024/_old/CVE-2024-3.json": json.dumps(make_record("CVE-2024-3")),
        "cves/delta.json": "[]",
    }
    tree = files.RecordTree(spark, write(tmp_path / "tree", contents))
    statuses = [
        row.status for row in scan_tree(tree.read()).orderBy("file_path").collect()
    ]
    assert statuses == ["published", "unreadable", "published", "ignored"]

    edition = refresh(folder, Feeds(record_files=tree)).edition
    assert sorted(collect_by_id(edition.rows(), "shard")) == [
        "CVE-2024-1",
        "CVE-2024-3",
    ]
    assert read_rejected_files(edition).collect() == [
        (list(contents)[1], "unreadable", "")
    ]


def test_requested_paths_are_read_without_listing_tree(spark, tmp_path):
    first_path, second_path, unrequested_path = (
        f"cves/2024/_old/CVE-{number}.json" for number in (1, 2, 3)
    )
    write(tmp_path, {"CVE-outside.json": "{}"})
    tree = files.RecordTree(
        spark,
        write(
            tmp_path / "tree",
            dict.fromkeys([first_path, second_path, unrequested_path], "{}"),
        ),
    )

    def get_loaded_paths(*paths: str) -> list[str]:
        paths_df = make_df(
            spark, "file_path string", [{"file_path": path} for path in paths]
        )
        return sorted(row.file_path for row in tree.read(paths_df).collect())

    missing = [f"cves/1999/CVE-{number}.json" for number in range(11_000)]
    assert get_loaded_paths(
        first_path, second_path, second_path, "cves/2024", "cves/2024/_old/*", *missing
    ) == [first_path, second_path]
    assert get_loaded_paths() == []
    assert (
        get_loaded_paths(
            "cves/2024/../../../CVE-outside.json", str(tmp_path / "CVE-outside.json")
        )
        == []
    )


@pytest.mark.parametrize("part_bytes", [1, 7, 40])
def test_large_csv_is_split_outside_quoted_fields(spark, tmp_path, part_bytes):
    titles = {f"id{number}": 'a "b",\r\n' * number for number in range(8)}
    lines = (
        f'"{title.replace(chr(34), 2 * chr(34))}",{cve_id}'
        for cve_id, title in titles.items()
    )
    text = "\r\n".join(["", "title,cve_id", "outdated,id7", *lines])
    root = Location(spark, write(tmp_path, {"a.csv": text}))
    parts_df = read_csv_parts(root, list_files(root), part_bytes).withColumnRenamed(
        "text", "csv_text"
    )
    assert parts_df.count() > 4
    assert collect_by_id(deduplicate_file_rows(parts_df), "title") == titles


def test_read_change_log_preserves_order(spark, tmp_path):
    item = {"cveId": "CVE-2024-1", "githubLink": "link", "dateUpdated": "today"}
    batches = [
        {
            "fetchTime": "B",
            "numberOfChanges": 2,
            "new": ["junk", item],
            "updated": [item],
        },
        {
            "fetchTime": "A",
            "updated": [{"cveId": "CVE-2024-2"}, item],
            "error": [{"message": "m"}],
        },
    ]
    log_df = files.read_change_log(
        spark, write(tmp_path, {"log.json": json.dumps(batches)}) + "/log.json"
    )
    assert sorted(explode_announcements(log_df).collect()) == [
        (1, "new", 2, "B", "CVE-2024-1", "link", "today"),
        (1, "updated", 1, "B", "CVE-2024-1", "link", "today"),
        (2, "updated", 2, "A", "CVE-2024-1", "link", "today"),
    ]
    assert sample_pending_errors(log_df, None) == [{"cve_id": None, "message": "m"}]
    assert sample_pending_errors(log_df, "A") == []
    assert_schema_matches(log_df, "delta_log")


def test_catalog_deduplication_keeps_last_entry_per_id(spark, tmp_path):
    entries = [{"cveID": "a", "dateAdded": "1"}, {"cveID": ""}, "junk", {"cveID": "a"}]
    document = {
        "catalogVersion": "2026.10",
        "dateReleased": "",
        "vulnerabilities": entries,
    }
    write(tmp_path, {"catalog.json": json.dumps(document)})
    catalog_df = files.read_catalog(spark, str(tmp_path / "catalog.json"))
    assert index_catalog(catalog_df).collect() == [("a", "", "")]
    assert get_catalog_date(catalog_df) == "2026.10"
    assert_schema_matches(catalog_df, "kev_catalog")


@pytest.mark.parametrize(
    "read", [files.read_catalog, files.read_change_log, files.read_snapshot]
)
@pytest.mark.parametrize(
    "text", ['[{"fetchTime": "cut of', "<html>Bad gateway</html>", ""]
)
def test_malformed_feed_raises_instead_of_reading_as_empty(spark, tmp_path, read, text):
    write(tmp_path, {"feed.json": text})
    with pytest.raises((PySparkException, ValueError), match="expected JSON document"):
        read(spark, str(tmp_path / "feed.json")).collect()


def test_read_snapshot_parses_json_and_returns_empty_if_missing(spark, tmp_path):
    write(tmp_path, {"snapshot.json": json.dumps({"a": {"dateAdded": "1"}})})
    snapshot_df = files.read_snapshot(spark, str(tmp_path / "snapshot.json"))
    assert snapshot_df.collect() == [("a", "1", None)]
    assert files.read_snapshot(spark, str(tmp_path / "missing.json")).isEmpty()


def test_read_shard_folder_discovers_csv_files_recursively(spark, tmp_path):
    contents = {
        "a.csv": 'title,cve_id\r\nold,x\r\n"new\r\n",x\r\n',
        "more/b.csv": "cve_id\ny",
    }
    shards_df = files.read_shard_folder(
        spark, write(tmp_path, contents | {"c.txt": "cve_id\nz"})
    )
    expected = {"x": ("a.csv", "new\r\n"), "y": ("more/b.csv", "")}
    assert (
        collect_by_id(deduplicate_file_rows(shards_df), "file_path", "title")
        == expected
    )
    assert deduplicate_file_rows(
        files.read_shard_folder(spark, str(tmp_path / "missing"))
    ).isEmpty()


def test_line_numbers_start_at_one(spark, tmp_path):
    write(tmp_path, {"log.md": "# Runs\r\n\nlast\n"})
    lines_df = files.read_lines(spark, str(tmp_path / "log.md"))
    assert lines_df.collect() == [(1, "# Runs"), (2, ""), (3, "last")]
    assert_schema_matches(lines_df, "run_log")
