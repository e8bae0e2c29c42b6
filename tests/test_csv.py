"""Tests for CSV reads and writes, using Python's csv module as the reference implementation."""

import csv
import io
import re
from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pytest

from recordlake.columns import CHANGE_COLUMNS, COLUMNS, DATE_COLUMNS
from recordlake.functions.csv_text import file_stem
from recordlake.operators.queries import read_shard_csv
from recordlake.operators.stats import collect_sizes, measure_shards
from recordlake.plans.queries import merge_shards_typed
from recordlake.runtime.files import Location
from recordlake.sinks import csv_export
from recordlake.sources.files import read_change_files
from tests.support import (
    MID,
    OLD,
    collect_by_id,
    get_executed_plan,
    make_df,
    stored_row,
    read_table_rows,
)

csv.field_size_limit(2**30)

HEADER = (",".join(COLUMNS) + "\n").encode()


def make_edge_case_rows(count: int) -> list[dict]:
    """Build rows in natural sort order with characters that could break a CSV writer or reader."""
    rng = Random(3)
    alphabet = 'a",\r\n\\ #\0\t\N{BYTE ORDER MARK}\N{LINE SEPARATOR}😀'
    ids = [f"CVE-2024-{number}" for number in range(count - 2)] + ["", "#7"]
    return [
        stored_row(
            cve_id,
            OLD if index % 4 == 0 else MID,
            **{
                name: "".join(rng.choices(alphabet, k=rng.randint(0, 3)))
                for name in COLUMNS[1:]
            },
        )
        for index, cve_id in enumerate(ids)
    ]


def expected_lines(rows: list[dict], shard: str) -> list[bytes]:
    def to_csv_line(row: dict) -> bytes:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(
            row[name] for name in COLUMNS
        )
        return buffer.getvalue().removesuffix("\r\n").encode() + b"\n"

    return [to_csv_line(row) for row in rows if row["shard"] == shard]


def export(spark, rows: list[dict], output_dir: Path, partitions: int = 3, **options):
    shuffled_df = make_df(
        spark, "shard_rows", Random(partitions).sample(rows, len(rows))
    )
    df = shuffled_df.repartition(partitions)
    sizes = collect_sizes(measure_shards(df))
    csv_export.write_shards(df, Location(spark, output_dir), **options)
    return sizes, sorted(output_dir.iterdir())


def read_contents(files: list[Path]) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in files}


@pytest.mark.parametrize(
    ("piece_rows", "piece_counts"), [(100_000, [1]), (30, range(5, 20))]
)
def test_concatenated_pieces_match_shard_content_and_size(
    spark, tmp_path, piece_rows, piece_counts
):
    rows = make_edge_case_rows(400)
    sizes, files = export(spark, rows, tmp_path / "out", piece_rows=piece_rows)
    pieces = [
        text
        for name, text in read_contents(files).items()
        if name.startswith(f"{MID}.")
    ]
    assert len(pieces) in piece_counts and all(
        piece.startswith(HEADER) for piece in pieces
    )
    concatenated = HEADER + b"".join(piece.removeprefix(HEADER) for piece in pieces)
    assert concatenated == HEADER + b"".join(expected_lines(rows, MID))
    assert sizes[MID].bytes == len(concatenated)
    assert all(re.fullmatch(r"\w+\.[0-9]+\.csv", path.name) for path in files)


def test_deleting_row_changes_only_its_piece(spark, tmp_path, like_a_cluster):
    rows = make_edge_case_rows(400)
    before = read_contents(
        export(spark, rows, tmp_path / "one", partitions=2, piece_rows=30)[1]
    )
    del rows[101]
    after = read_contents(
        export(spark, rows, tmp_path / "two", partitions=5, piece_rows=30)[1]
    )
    assert before.keys() == after.keys()
    assert [
        b"\nCVE-2024-101," in before[name]
        for name in before
        if before[name] != after[name]
    ] == [True]


@pytest.mark.parametrize("piece_rows", [40, 100_000])
def test_export_round_trip_preserves_all_values(spark, tmp_path, piece_rows):
    rows = make_edge_case_rows(300)
    rows[7]["description_en"] = 'long, "quoted"\r\n' * 20_000
    export(spark, rows, tmp_path / "a b%+", piece_rows=piece_rows)
    expected = [
        (shard, line_no, *(row[name] for name in COLUMNS))
        for shard in (OLD, MID)
        for line_no, row in enumerate(
            (row for row in rows if row["shard"] == shard), start=1
        )
    ]
    actual_df = csv_export.read_numbered_rows(
        spark, Location(spark, tmp_path / "a b%+")
    )
    assert sorted(actual_df.collect()) == expected


def test_shard_names_cannot_cause_hidden_files_or_path_traversal(spark, tmp_path):
    shards = ["", "%", "_a", ".a", "../a", "a.0100", "a", "a+b é"]
    export(spark, [stored_row(name, name) for name in shards], tmp_path / "out")
    assert {path.parent for path in tmp_path.rglob("*.csv")} == {tmp_path / "out"}
    actual_df = csv_export.read_shards(spark, Location(spark, tmp_path / "out"))
    assert collect_by_id(actual_df, "shard") == {name: name for name in shards}


def test_change_file_is_header_only_above_row_limit(spark, tmp_path):
    changes = [
        dict(
            zip(
                CHANGE_COLUMNS,
                (f"CVE-2024-{number}", "added", "", MID, f"{day}T07:00:00Z"),
            )
        )
        for day, numbers in {"2026-03-01": (10, 2), "2026-03-02": (1, 2, 3)}.items()
        for number in numbers
    ]
    folder = Location(spark, tmp_path / "changes")
    changes_df = make_df(spark, "change_rows", changes)
    files = csv_export.write_change_files(changes_df, folder, max_rows=2)
    files |= csv_export.write_change_files(
        changes_df.limit(0), folder, counts={"2026-03-03": 0}
    )

    outcomes = {
        day: (file.change_count, file.suppressed) for day, file in files.items()
    }
    assert outcomes == {
        "2026-03-01": (2, False),
        "2026-03-02": (3, True),
        "2026-03-03": (0, False),
    }
    suppressed = tmp_path / "changes" / "changes_2026-03-02.csv"
    assert suppressed.read_text() == "cve_id,change_type,date_updated,shard,run_utc\n"
    actual = [row.asDict() for row in read_change_files(spark, folder.path).collect()]
    assert actual == [changes[1], changes[0]]


def read_extract_rows(tables_dir: str):
    """Yield (file path, cells) for each data row in the CSV extracts. Missing columns are None."""
    for file in read_table_rows(tables_dir, "shard_files"):
        if file["file_path"].endswith(".csv") and file["csv_text"]:
            header, *rows = filter(
                None, csv.reader(io.StringIO(file["csv_text"], newline=""))
            )
            for row in rows:
                cells = dict.fromkeys(header, "") | dict(zip(header, row))
                yield file["file_path"], {name: cells.get(name) for name in COLUMNS}


def test_reads_each_extract_using_its_own_header(spark, tables_dir):
    last_rows = {
        (path, cells["cve_id"] or ""): (path, *(cell or "" for cell in cells.values()))
        for path, cells in read_extract_rows(tables_dir)
    }
    assert sorted(read_shard_csv(spark, tables_dir).collect()) == sorted(
        last_rows.values()
    )


def test_assigns_piece_names_without_python_udf(spark, tmp_path):
    # Synthetic shard names that need escaping.
    shards = ["", MID, "_a_", "../b c+d", "*~%7E", "é😀\n"]
    df = make_df(
        spark, "shard_rows", [stored_row("CVE-2024-1", shard=name) for name in shards]
    )
    pieces_df = csv_export.in_pieces(df, piece_rows=100_000, row_count=len(shards))
    assert "MapInArrow" not in get_executed_plan(pieces_df)
    csv_export.write_pieces(pieces_df, Location(spark, tmp_path))
    expected_names = {f"{file_stem(name)}.0.csv" for name in shards}
    assert {file.name for file in tmp_path.iterdir()} == expected_names


def test_merged_extracts_keep_all_rows_and_cast_valid_values(spark, tables_dir):
    def try_cast(name: str, cell: str | None):
        pattern, convert = {
            "cvss_base_score": (r"[0-9]+(\.[0-9]+)?", float),
            "cisa_kev": ("[0-9]{1,18}", int),
            **dict.fromkeys(
                DATE_COLUMNS, ("[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat)
            ),
        }.get(name, ("(?s).*", str))
        try:
            return (
                convert(cell)
                if cell is not None and re.fullmatch(pattern, cell)
                else None
            )
        except ValueError:
            return None

    expected = Counter(
        (path, *map(try_cast, cells, cells.values()))
        for path, cells in read_extract_rows(tables_dir)
    )
    assert (
        Counter(map(tuple, merge_shards_typed(spark, tables_dir).collect())) == expected
    )
