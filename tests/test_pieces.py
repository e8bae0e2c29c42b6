"""Tests for piece sizing, the piece metadata table and lookups by ID."""

import csv
import json
import shutil
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from recordlake.duckdb_sql import load_statement
from recordlake.operators import merge, pieces
from recordlake.operators.pieces import split_into_pieces, is_piece_boundary
from recordlake.plans import delta, maintenance, queries
from recordlake.plans.refresh import refresh
from recordlake.sinks import data_folder, id_tables
from recordlake.sinks.data_folder import DataFolder
from recordlake.sources.tables import read_table
from tests.scenario import CHANGED_FETCHES, CHANGED_LOG, DAY_TWO, FIRST_TREE, make_feeds
from tests.support import (
    MID,
    NEW,
    OLD,
    make_arrow_table,
    collect_by_id,
    run_duckdb_query,
    make_df,
    make_ids_df,
    collect_scan_metrics,
    shard_files,
    stored_row,
)

csv.field_size_limit(2**30)

ID_KINDS = {
    "dense": [f"CVE-2024-{number:04d}" for number in range(6000)],
    "sparse": [
        f"CVE-{1999 + number // 240}-{number * 10**9}" for number in range(6000)
    ],
    "malformed": sorted(f"no number, é{number}" for number in range(6000)),
}


def commit_rows(folder: DataFolder, rows: list[dict], piece_rows: int):
    draft = folder.current().draft()
    df = make_df(folder.spark, "shard_rows", Random(len(rows)).sample(rows, len(rows)))
    draft.replace_dataset(df, len(rows), piece_rows)
    return draft.commit()


def commit_changes(folder: DataFolder, upserts: list[dict], withdrawn_ids: list[str]):
    draft = folder.current().draft()
    edits_df = make_df(
        folder.spark, "shard_rows", upserts + list(map(stored_row, withdrawn_ids))
    )
    edits_df = edits_df.withColumn("withdrawn", edits_df.cve_id.isin(withdrawn_ids))
    planned_changes = merge.plan_changes(draft.rows_near(edits_df), edits_df)
    delta.merge_changes(draft, delta.write_changes(draft, planned_changes))
    return draft.commit()


def paths(edition) -> set[str]:
    return {
        path for shard_files in shard_files(edition).values() for path in shard_files
    }


def read_contents(edition) -> dict[str, bytes]:
    return {Path(path).name: Path(path).read_bytes() for path in paths(edition)}


def find_piece_heads(spark, ids: list[str], piece_rows: int) -> list[str]:
    head_ids = {
        cve_id
        for (cve_id,) in make_ids_df(spark, ids)
        .filter(is_piece_boundary(piece_rows))
        .collect()
    }
    return [cve_id for cve_id in ids if cve_id in head_ids]


def test_piece_sizes_are_near_target_for_dense_sparse_and_malformed_ids(folder):
    rows = [
        stored_row(cve_id, kind) for kind, ids in ID_KINDS.items() for cve_id in ids
    ]
    for kind, files in shard_files(commit_rows(folder, rows, piece_rows=100)).items():
        ids_per_piece = [
            [row[0] for row in csv.reader(Path(path).open())][1:] for path in files
        ]
        assert sum(ids_per_piece, []) == ID_KINDS[kind] and files == sorted(files)
        assert (
            40 <= len(ids_per_piece) <= 85
            and 0 < min(map(len, ids_per_piece)) <= max(map(len, ids_per_piece)) <= 1000
        )


def test_sections_are_balanced_and_need_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pieces, "_SECTION_ROWS", (500, 500))
    df = make_df(spark, "shard_rows", list(map(stored_row, ID_KINDS["malformed"])))
    split_df = split_into_pieces(df, 10, 6000)
    sizes = [count for _, count in split_df.groupBy("section").count().collect()]
    assert len(sizes) == 12 and max(sizes) < 1000
    assert (
        split_df.select("head", "section").distinct().count()
        == split_df.select("head").distinct().count()
    )
    assert (
        split_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_one_change_rewrites_at_most_two_pieces(spark, folder):
    ids = ID_KINDS["dense"][:200]
    head_ids = find_piece_heads(spark, ids, 10)
    non_head_ids = [cve_id for cve_id in ids if cve_id not in head_ids]
    missing_ids = head_ids[3], non_head_ids[90]
    edition = commit_rows(
        folder, [stored_row(cve_id) for cve_id in ids if cve_id not in missing_ids], 10
    )
    for upsert_ids, withdrawn_ids, num_removed, num_written in [
        ([head_ids[3]], [], 1, 2),
        ([non_head_ids[90]], [], 1, 1),
        ([head_ids[5]], [], 1, 1),
        ([], [head_ids[7]], 2, 1),
        ([], [non_head_ids[20]], 1, 1),
    ]:
        before = paths(edition)
        edition = commit_changes(
            folder,
            [stored_row(cve_id, title="new") for cve_id in upsert_ids],
            withdrawn_ids,
        )
        assert (len(before - paths(edition)), len(paths(edition) - before)) == (
            num_removed,
            num_written,
        )


def test_delta_output_is_byte_identical_to_full_rebuild(
    spark, folder, tmp_path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(pieces, "_SECTION_ROWS", (40, 40))
    monkeypatch.setattr(pieces, "_PIECES_PER_SEARCH", 7)
    rng = Random(11)
    ids = [cve_id for kind_ids in ID_KINDS.values() for cve_id in kind_ids[:100]] + [
        "",
        "CVE-2024-7",
    ]
    rows = {cve_id: stored_row(cve_id, rng.choice([OLD, MID])) for cve_id in ids[::2]}
    commit_rows(folder, list(rows.values()), piece_rows=3)
    for day, count in enumerate([20, 150, 20]):
        changed_ids = rng.sample(ids, 2 * count)
        shards = rng.choices([OLD, MID, NEW], k=len(changed_ids))
        upserts = [
            stored_row(*id_and_shard, title=str(day))
            for id_and_shard in zip(changed_ids, shards)
        ]
        edition = commit_changes(folder, upserts[:count], changed_ids[count:])
        rows = {
            cve_id: row for cve_id, row in rows.items() if cve_id not in changed_ids
        }
        rows |= {row["cve_id"]: row for row in upserts[:count]}
        monkeypatch.setattr(data_folder, "MAX_BROADCAST_PIECES", 0)
    rebuilt = commit_rows(
        DataFolder(spark, str(tmp_path / "anew")), list(rows.values()), piece_rows=3
    )
    assert (
        read_contents(edition) == read_contents(rebuilt)
        and edition.sizes() == rebuilt.sizes()
    )
    assert {row.cve_id: row.asDict() for row in edition.rows().collect()} == rows
    assert edition.rows().count() == len(rows)


def test_deleting_superseded_files_preserves_current_edition(folder, monkeypatch):
    monkeypatch.setattr(pieces, "_SECTION_ROWS", (20, 20))
    ids = ID_KINDS["dense"][:200]
    commit_rows(folder, list(map(stored_row, ids)), piece_rows=5)
    edition = commit_changes(
        folder, [stored_row(cve_id, title="new") for cve_id in ids[:90]], ids[190:]
    )
    before = read_contents(edition), sorted(edition.rows().collect())
    superseded_paths = list(folder.superseded())
    assert any("/section=" in path for path in superseded_paths)
    for path in map(Path, superseded_paths):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert (read_contents(edition), sorted(folder.current().rows().collect())) == before
    assert {str(path) for path in Path(folder.root.path).rglob("*.csv")} == paths(
        edition
    )
    assert list(folder.superseded()) == []


def test_dataset_can_be_emptied_and_repopulated(folder):
    ids = ID_KINDS["dense"][:30]
    commit_rows(folder, list(map(stored_row, ids)), piece_rows=5)
    empty_edition = commit_changes(folder, [], ids)
    assert (
        empty_edition.shards,
        empty_edition.rows().count(),
        empty_edition.state["total_rows"],
    ) == ([], 0, 0)
    assert list(
        collect_by_id(commit_changes(folder, [stored_row(ids[9])], []).rows(), "title")
    ) == [ids[9]]


def test_commit_metadata_stays_small_and_preserves_target_piece_size(spark, folder):
    edition = commit_rows(
        folder, list(map(stored_row, ID_KINDS["dense"][:2000])), piece_rows=4
    )
    assert edition.manifest.piece_count > 400 and len(folder.commits.read(1)) < 1000
    refresh(folder, make_feeds(spark, tree=FIRST_TREE), replace(DAY_TWO, mode="full"))
    assert json.loads(folder.commits.read(2))["published_files"]["piece_rows"] == 4


def test_point_lookup_reads_one_partition_and_one_row_group(spark, folder, monkeypatch):
    monkeypatch.setattr(pieces, "_SECTION_ROWS", (3000, 3000))
    ids = [f"CVE-2024-{number}" for number in range(10_000, 34_000, 2)]
    edition = commit_rows(
        folder, [stored_row(cve_id, title=cve_id[::-1]) for cve_id in ids], 100
    )

    def lookup_with_metrics(*lookup_ids: str) -> tuple[list[str], int, int]:
        result_df = edition.rows_of(make_ids_df(spark, lookup_ids))
        (scan,) = (
            scan
            for scan in collect_scan_metrics(result_df)
            if "dynamicpruning" in scan["plan"]
        )
        return (
            sorted(collect_by_id(result_df, "title")),
            scan["numFiles"],
            scan["numOutputRows"],
        )

    assert len(edition.rows().inputFiles()) > 4
    matched_ids, files_read, rows_read = lookup_with_metrics(ids[4321])
    assert (matched_ids, files_read) == ([ids[4321]], 1) and 0 < rows_read <= 1000
    # Only a Bloom filter can rule out a missing ID that falls within the stored min/max range.
    assert lookup_with_metrics("CVE-2024-18643") == ([], 1, 0)
    missing_ids = [f"CVE-2024-{number}" for number in range(10_001, 34_000, 800)]
    assert lookup_with_metrics(*missing_ids)[::2] == ([], 0)
    monkeypatch.setattr(id_tables, "MAX_LISTED_IDS", 3)
    joined_df = edition.rows_of(make_ids_df(spark, [*ids[:5], None, "x"]))
    assert sorted(collect_by_id(joined_df, "title")) == ids[:5]


def test_adopted_shard_stays_in_place_until_modified(spark, folder, built, tmp_path):
    initial_edition = built.current()
    rows = [row.asDict() for row in initial_edition.rows().collect()]
    pq.write_table(make_arrow_table("shard_rows", rows), tmp_path / "rows.parquet")
    snapshot_path = initial_edition.output_path(data_folder.SNAPSHOT)
    maintenance.register_existing_dataset(
        folder, str(tmp_path / "rows.parquet"), snapshot_path, initial_edition.state
    )
    day_two_feeds = make_feeds(spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES)
    edition = refresh(folder, day_two_feeds, DAY_TWO).edition
    assert (edition.manifest.adopted_shards, edition.shards) == ([OLD], [OLD, MID])
    with pytest.raises(ValueError, match="export_adopted"):
        edition.csv_files()
    exported = maintenance.export_adopted(folder)
    assert (
        list(shard_files(exported)) == [OLD, MID]
        and exported.sizes() == edition.sizes()
    )
    assert sorted(exported.rows().collect()) == sorted(edition.rows().collect())


def test_ten_changes_rewrite_under_a_quarter_of_the_sample(spark, folder, data_root):
    df = read_table(spark, str(data_root / "sf0.1"), "shard_rows")
    before = maintenance.publish_rows(folder, df)
    sampled_rows = Random(13).sample(
        sorted(before.rows().select("cve_id", "shard").collect()), 10
    )
    after = commit_changes(
        folder, [stored_row(*row, title="new") for row in sampled_rows], []
    )
    rewritten = set(after.pieces().collect()) - set(before.pieces().collect())
    assert (
        len(rewritten) <= 10
        and sum(piece.rows for piece in rewritten) < after.row_count / 4
    )


def test_sample_pieces_stay_bounded_after_delta(spark, tables_dir):
    expected = run_duckdb_query(tables_dir, load_statement("delta_refresh")).to_pylist()
    actual = queries.delta_bounded_pieces(spark, tables_dir).collect()
    parsed_rows = [[*next(csv.reader([row.csv_line])), row.shard] for row in actual]
    assert sorted(parsed_rows) == sorted(list(row.values()) for row in expected)
    for shard in {row.shard for row in actual}:
        piece_numbers = [row.piece_no for row in actual if row.shard == shard]
        assert set(piece_numbers) == set(range(1, max(piece_numbers) + 1))
        assert (
            len(piece_numbers) // 200
            <= max(piece_numbers)
            <= 8 + len(piece_numbers) / 25
        )
