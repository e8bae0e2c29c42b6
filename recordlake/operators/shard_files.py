"""Parse CSV extracts of the dataset and build typed views of its rows.

Spark's CSV reader maps columns by position, using one schema for all files. The extracts have
schema drift (missing, extra or reordered columns), so each file is parsed using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    when,
)

from recordlake.columns import COLUMNS, DATE_COLUMNS, LIST_COLUMNS
from recordlake.functions.csv_text import split_cells, split_rows
from recordlake.functions.dates import valid_date
from recordlake.functions.packed import unpack
from recordlake.functions.scores import score
from recordlake.functions.text import blank_as_null, null_as_blank, parse_bigint
from recordlake.operators.keys import last_per_key


def parse_csv_files(files: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse the `.csv` files into data rows with `file_path`, `part_no`, `row_no` and `columns`.

    A large file may span several input rows, numbered by `part_no`, each including the header.
    Columns missing from a file are null, and cells missing from a short row are ''.
    """
    header = col("header")
    source_cols = ["file_path", "part_no"]
    if "part_no" not in files.columns:
        files = files.withColumn("part_no", lit(0))
    positions = array(
        *(array_position(header, name).cast("int") - 1 for name in columns)
    )
    lines = (
        files.filter(col("file_path").endswith(".csv"))
        .select(*source_cols, split_rows("csv_text").alias("lines"))
        .withColumn("header", split_cells(get("lines", 0)))
        .withColumn("places", positions)
        .select(*source_cols, "places", posexplode("lines").alias("row_no", "line"))
        .filter(col("row_no") > 0)
        .withColumn("cells", split_cells("line"))
    )

    def get_cell(position: Column) -> Column:
        return when(position >= 0, null_as_blank(get("cells", position)))

    cells = (
        get_cell(col("places")[index]).alias(name) for index, name in enumerate(columns)
    )
    return lines.select(*source_cols, "row_no", *cells)


def deduplicate_file_rows(files: DataFrame) -> DataFrame:
    """Keep the last row per file and id, filling missing values with ''."""
    rows = parse_csv_files(files).fillna("", list(COLUMNS))
    order_cols = ["part_no", "row_no"]
    return last_per_key(rows, ["file_path", "cve_id"], order_cols).drop(*order_cols)


def cast_columns(df: DataFrame) -> DataFrame:
    """Cast the score, exploited flag and date columns. Invalid values become null."""
    return df.withColumns(
        {
            "cvss_base_score": score(),
            "cisa_kev": parse_bigint("cisa_kev"),
            **{name: valid_date(name) for name in DATE_COLUMNS},
        }
    )


def to_typed_rows(stored: DataFrame) -> DataFrame:
    """Prepare the dataset for SQL with typed columns, arrays and a `last_changed` date."""
    last_changed = valid_date(coalesce(blank_as_null("date_updated"), "date_published"))
    array_cols = {name: unpack(name) for name in LIST_COLUMNS}
    typed = cast_columns(
        stored.withColumns({"last_changed": last_changed, **array_cols})
    )
    return typed.select(*COLUMNS, "last_changed", "shard")
