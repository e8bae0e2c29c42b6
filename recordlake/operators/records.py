"""Classify the files in the upstream tree, parse CVE records and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract,
    size,
    substring_index,
    when,
)

from recordlake.functions.documents import parse_json_object
from recordlake.functions.expressions import all_true_keys, built_once, first_true_key
from recordlake.functions.ids import id_year, is_well_formed
from recordlake.functions.record_fields import (
    FULL_RECORD_SCHEMA,
    cna_container,
    metadata_field,
    record_schema,
)
from recordlake.functions.text import blank_as_null
from recordlake.operators.keys import last_per_key, lookup_join
from recordlake.runtime.scratch import checkpoint_reliably

# Valid record states. Only published records are included in the dataset.
PUBLISHED = "PUBLISHED"
REJECTED = "REJECTED"
RESERVED = "RESERVED"

# Record files are named CVE-*.json and can be at any depth under cves/<year>/.
_RECORD_PATH_PATTERN = r"(?s)^cves/([0-9]{1,9})/(?:.*/)?CVE-[^/]*\.json\z"


def folder_year() -> Column:
    """Extract the year folder from `file_path`, or null for a non-record file."""
    return blank_as_null(regexp_extract("file_path", _RECORD_PATH_PATTERN, 1)).cast(
        "int"
    )


def is_published() -> Column:
    return col("state") == PUBLISHED


def with_parsed_record(df: DataFrame, schema: str, condition: Column) -> DataFrame:
    """Parse `body` using `schema` and add the `record`, `record_id` and `state` columns.

    All three are null if the body is not a single JSON object or `condition` is not met. The parse
    is wrapped in a generator (`explode`) because, with a plain projection, the optimizer would
    inline it into every downstream filter on the record.
    """
    parsed = df.withColumn(
        "record", explode(array(when(condition, _parse_body(schema))))
    )
    return parsed.withColumns(
        {"record_id": _metadata_field("cveId"), "state": _metadata_field("state")}
    )


def scan_tree(files: DataFrame, schema: str = FULL_RECORD_SCHEMA) -> DataFrame:
    """Return every file with its `folder_year`, `record`, `cve_id`, `state` and `status`.

    The status is 'ignored' for non-record files, else 'unreadable', 'published' or 'unpublished'.
    """
    is_record_file = col("folder_year").isNotNull()
    status = first_true_key(
        {
            "ignored": ~is_record_file,
            "unreadable": col("record").isNull(),
            "published": is_published(),
        },
        otherwise="unpublished",
    )
    parsed = with_parsed_record(
        files.withColumn("folder_year", folder_year()), schema, is_record_file
    )
    return parsed.withColumnRenamed("record_id", "cve_id").withColumn("status", status)


def get_readable_records(
    files: DataFrame, schema: str = FULL_RECORD_SCHEMA
) -> DataFrame:
    """Return all parseable records in the tree, regardless of state."""
    return scan_tree(files, schema).filter(col("record").isNotNull())


def get_published_records(
    files: DataFrame, schema: str = FULL_RECORD_SCHEMA
) -> DataFrame:
    return scan_tree(files, schema).filter(is_published())


def get_current_records(files: DataFrame, schema: str, *columns: Column) -> DataFrame:
    """Select `cve_id` and `columns` from the records a rebuild includes, deduplicated by id."""
    valid_records = get_published_records(files, schema).filter(
        id_year("cve_id").isNotNull()
    )
    projected = valid_records.select("cve_id", "file_path", *columns)
    return last_per_key(projected, ["cve_id"], ["file_path"]).drop("file_path")


def upsert_tree_files(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `files`, keyed on `file_path`."""
    unchanged = files.join(updates, "file_path", "left_anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def count_by_folder_year(records: DataFrame) -> DataFrame:
    return records.groupBy("folder_year").agg(count("*").alias("published_count"))


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the `file_path` of each invalid record file, with its failed checks in `problems`."""
    cve_id = col("cve_id")
    has_id = cve_id != ""
    file_name = substring_index("file_path", "/", -1)
    file_problems = all_true_keys(
        {
            "unreadable": col("record").isNull(),
            "no_id": ~has_id,
            "malformed_id": has_id & ~is_well_formed(cve_id),
            "name_mismatch": has_id & (concat(cve_id, lit(".json")) != file_name),
            "wrong_folder": id_year(cve_id) != col("folder_year"),
            "unknown_state": ~col("state").isin(PUBLISHED, REJECTED, RESERVED),
            "no_cna": is_published() & cna_container().isNull(),
        }
    )
    validated = checkpoint_reliably(
        scan_tree(files, record_schema())
        .filter(col("folder_year").isNotNull())
        .select("file_path", "cve_id", file_problems.alias("problems"))
    )
    duplicate_ids = (
        validated.filter(has_id).groupBy("cve_id").count().filter(col("count") > 1)
    )
    problems = concat(
        "problems", all_true_keys({"repeated_id": col("count").isNotNull()})
    )
    return (
        lookup_join(validated, duplicate_ids, ["cve_id"])
        .select("file_path", problems.alias("problems"))
        .filter(size("problems") > 0)
    )


@built_once
def _parse_body(schema: str) -> Column:
    return parse_json_object("body", schema)


@built_once
def _metadata_field(name: str) -> Column:
    return when(col("record").isNotNull(), metadata_field(name))
