"""Tests for auditing and repairing stored pieces. All corruption is simulated."""

from pathlib import Path

import pytest

from recordlake.cli import main
from recordlake.plans.audit import (
    UnrecoverablePiecesError,
    audit_pieces,
    is_faulty,
    repair_pieces,
)
from tests.support import make_df, stored_row

TITLE = 'say "this",\r\nplease'


@pytest.fixture
def stored(spark, folder):
    draft = folder.current().draft()
    rows = [stored_row(f"CVE-2024-{number}", title=TITLE) for number in range(200)]
    draft.replace_dataset(make_df(spark, "shard_rows", rows), len(rows), piece_rows=10)
    return draft.commit()


def csv_files(edition) -> list[Path]:
    file_rows = edition.csv_files().orderBy("piece").collect()
    return [Path(edition.folder.locate(row.file_path)) for row in file_rows]


def read_contents(edition) -> tuple:
    files = {file.name: file.read_bytes() for file in csv_files(edition)}
    return files, sorted(edition.rows().collect()), edition.sizes()


def corrupt_table(folder) -> None:
    for file in Path(folder.root.path).glob("rows/*/*/*.parquet"):
        file.write_bytes(file.read_bytes()[:-100])


def test_reports_and_rewrites_only_faulty_csv_files(folder, stored):
    before, (deleted, edited, truncated, bad_header, *intact) = read_contents(
        stored
    ), csv_files(stored)
    deleted.unlink()
    edited.write_bytes(edited.read_bytes().replace(b"this", b"that", 1))
    truncated.write_bytes(truncated.read_bytes()[:-1])
    bad_header.write_bytes(bad_header.read_bytes().replace(b"title", b"TITLE"))

    faulty_df = (
        audit_pieces(stored)
        .filter(is_faulty())
        .select("piece", "csv_problem", "table_problem")
    )
    damaged = [(file.name, "damaged", None) for file in (edited, truncated, bad_header)]
    assert sorted(faulty_df.collect()) == [(deleted.name, "missing", None), *damaged]
    assert repair_pieces(folder) == 4
    assert read_contents(folder.current()) == before
    assert csv_files(folder.current())[4:] == intact


def test_restores_unreadable_table_from_csv(spark, folder, stored, capsys):
    before = read_contents(stored)
    command = ["audit", "--data-dir", folder.root.path]
    corrupt_table(folder)
    with pytest.raises(SystemExit, match=f"{len(before[0])} pieces are faulty"):
        main(command, spark)
    assert "CSV sound, table missing" in capsys.readouterr().out
    main([*command, "--repair"], spark)
    assert read_contents(folder.current()) == before


def test_repair_does_not_commit_when_piece_is_unrecoverable(folder, stored):
    deleted = csv_files(stored)[1]
    deleted.unlink()
    corrupt_table(folder)
    with pytest.raises(UnrecoverablePiecesError, match=deleted.name):
        repair_pieces(folder)
    assert folder.current().number == stored.number


def test_repair_is_noop_for_empty_folder(folder):
    assert (repair_pieces(folder), folder.current().number) == (0, 0)
