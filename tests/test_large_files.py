"""Tests for parallel reads and writes of single large files. The malformed files are synthetic."""

import csv
import io
import json
import zlib
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from recordlake.runtime.bulk_files import list_files
from recordlake.runtime.files import Location
from recordlake.runtime.large_files import assemble_files, compute_checksums
from recordlake.sources.csv_blocks import count_csv_rows, read_csv_parts
from recordlake.sources.json_blocks import read_json_array, read_json_object
from recordlake.sources.plain_folder import describe_shard_files
from tests.support import get_executed_plan, make_df

csv.field_size_limit(2**30)


def parse_csv_rows(text: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def assert_matches_python_csv(
    spark, folder, texts: list[str], block_bytes: int
) -> list:
    for index, text in enumerate(texts):
        (folder / str(index)).write_bytes(text.encode())
    root = Location(spark, folder)
    parts = read_csv_parts(root, list_files(root), block_bytes)
    parts = sorted(parts.withColumn("task", spark_partition_id()).collect())
    for index, text in enumerate(texts):
        tables = [
            parse_csv_rows(part.text) for part in parts if part.file_path == str(index)
        ]
        header, data_rows = parse_csv_rows(text)[:1], [
            row for table in tables for row in table[1:]
        ]
        assert all(table[:1] == header for table in tables if table), text
        assert header + data_rows == parse_csv_rows(text), text
    expected_counts = {
        str(index): len(parse_csv_rows(text)[1:]) for index, text in enumerate(texts)
    }
    assert (
        dict(count_csv_rows(root, list_files(root), block_bytes).collect())
        == expected_counts
    )
    return parts


@pytest.mark.parametrize("block_bytes", [1, 5, 16])
def test_csv_with_quotes_and_newlines_splits_on_row_boundaries(
    spark, tmp_path, block_bytes
):
    rng = Random(block_bytes)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "a", "é", ',"', '"\n']
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 40))) for _ in range(150)]
    assert len(assert_matches_python_csv(spark, tmp_path, texts, block_bytes)) > 200


def test_csv_with_fields_spanning_blocks_is_read_in_parallel(spark, tmp_path):
    rows = [
        ["id", "text\nin two lines"],
        *([str(n), f'say "{n}",\nplease'] for n in range(40_000)),
    ]
    rows[7000][1] = 'long, "quoted"\r\n' * 14_000
    rows[9000][1] = '"' * 40_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    parts = assert_matches_python_csv(spark, tmp_path, [buffer.getvalue()], 1 << 14)
    assert len(parts) > 60 and len({part.task for part in parts}) >= 4


def test_describe_shard_files_does_not_shuffle_file_contents(spark, tmp_path):
    content = b'id,text\n1,"two\nlines"\n\n2,last'
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards" / "one.csv").write_bytes(content)
    stats_df = describe_shard_files(Location(spark, tmp_path))
    assert stats_df.collect() == [("one.csv", 2, len(content), zlib.crc32(content))]
    assert "text#" not in get_executed_plan(stats_df)


def elements(spark, tmp_path, text: str, block_bytes: int, member: str | None = None):
    (tmp_path / "feed.json").write_bytes(text.encode())
    schema = "struct<text: string, list: array<string>>"
    return read_json_array(
        spark, str(tmp_path / "feed.json"), schema, member, block_bytes
    )


@pytest.mark.parametrize(
    ("block_bytes", "member"), [(1, None), (7, "items"), (300, None)]
)
def test_json_element_positions_are_independent_of_block_size(
    spark, tmp_path, block_bytes, member
):
    rng = Random(block_bytes)

    def make_text() -> str:
        return "".join(rng.choices('\\\\\\"[]{},: é😀', k=rng.randint(0, 8)))

    items = [
        {"text": make_text(), "list": [make_text(), make_text()], "more": [{}, [[], 1]]}
        for _ in range(60)
    ]
    items[3], items[4], items[59] = make_text(), [1, 2], None
    envelope = {
        "note": '"items": [1, 2]',
        "other": [1, 2],
        "after": {"items": [3, 4]},
        "n": 1.10,
    }
    document = (
        {"note": None, "other": None, "items": items} | envelope if member else items
    )
    parsed = elements(
        spark, tmp_path, json.dumps(document, ensure_ascii=False), block_bytes, member
    )
    rows = sorted(parsed.elements.withColumn("task", spark_partition_id()).collect())
    expected = [
        (item["text"], item["list"]) if isinstance(item, dict) else None
        for item in items
    ]
    assert [row[:2] for row in rows] == list(enumerate(expected, 1))
    assert len({row.task for row in rows}) > 1
    if member:
        assert (parsed.envelope["items"], parsed.envelope["n"]) == ([], "1.1")


def test_json_object_members_are_read_across_blocks(spark, tmp_path):
    members = {f'"{number}", {{': ["}", "\\"] * (number % 3) for number in range(50)}
    (tmp_path / "members.json").write_text(json.dumps(members, indent=1))
    members_df = read_json_object(
        spark, str(tmp_path / "members.json"), "array<string>", 20
    )
    assert sorted(members_df.collect()) == sorted(members.items())


def test_empty_json_array_has_no_elements(spark, tmp_path):
    assert elements(spark, tmp_path, " [\n  ]\n", 2).elements.collect() == []


@pytest.mark.parametrize(
    ("text", "member"),
    [
        ('[{"text": "a"}, {"text": "b"},]', None),
        ('[{"text": "a"},, {"text": "b"}]', None),
        ('[{"text": "a"} {"text": "b"}, {}]', None),
        ('[{"text": "a}, {"text": "b"}, {}]', None),
        ('[{"text": "a"}, {"text": "b"}] [{}]', None),
        ('[{"text": "a"}, {"text": "b"}}', None),
        ('{"items": [{}, {}], "other": [1 2]}', "items"),
        ('{"items": {"a": {}}}', "items"),
    ],
)
def test_malformed_json_fails_the_read(spark, tmp_path, text, member):
    with pytest.raises((PySparkException, ValueError), match="expected JSON document"):
        elements(spark, tmp_path, text, 3, member).elements.collect()


@pytest.mark.parametrize("in_place", [True, False])
def test_files_are_assembled_from_byte_ranges_and_checksummed_by_block(
    spark, tmp_path, in_place
):
    rng, parts, expected = Random(12), [], {}
    sources = {f"from/{number}": rng.randbytes(1000) for number in range(5)}
    (tmp_path / "from").mkdir()
    for name, content in sources.items():
        (tmp_path / name).write_bytes(content)
    for target in ("a b%", "deep/b"):
        source_paths = rng.choices(list(sources), k=40)
        spans = [
            (source, *sorted(rng.sample(range(1001), 2))) for source in source_paths
        ]
        chunks = [sources[source][begin:end] for source, begin, end in spans]
        offsets = accumulate(map(len, chunks), initial=0)
        parts += [(target, offset, *span) for offset, span in zip(offsets, spans)]
        expected[target] = b"".join(chunks)
    schema = "file_path string, offset bigint, source string, begin bigint, end bigint"
    columns = [field.split()[0] for field in schema.split(",")]
    parts_df = make_df(
        spark, schema, [dict(zip(columns, part)) for part in rng.sample(parts, 80)]
    )
    root = Location(spark, tmp_path / "to")
    assemble_files(Location(spark, tmp_path), parts_df, root, in_place)
    assert {
        name: (tmp_path / "to" / name).read_bytes() for name in expected
    } == expected
    checksums = sorted(
        compute_checksums(root, list_files(root), block_bytes=777).collect()
    )
    assert checksums == [
        (name, len(data), zlib.crc32(data)) for name, data in expected.items()
    ]
