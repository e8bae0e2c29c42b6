"""Validate the raw fetches of announced records and convert them to dataset edits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, when, xxhash64

from recordlake.columns import STORED_COLUMNS
from recordlake.functions.bands import Bands
from recordlake.functions.expressions import built_once, first_true_key
from recordlake.functions.ids import id_year
from recordlake.functions.record_fields import FULL_RECORD_SCHEMA
from recordlake.operators.catalog import flag_exploited
from recordlake.operators.flatten import flatten
from recordlake.operators.keys import last_per_key, lookup_join
from recordlake.operators.records import folder_year, is_published, with_parsed_record

FETCH_ORDER = ("fetched_at", "fetch_id")

# Fetch metadata retained in addition to the response body.
RECEIPT_COLUMNS = ("record_link", "fetch_id", "fetched_at", "http_status", "outcome")
FAILURE_SCHEMA = """cve_id string, record_link string, fetch_id bigint, fetched_at timestamp,
    http_status int, outcome string, body string"""


def is_successful() -> Column:
    """Return whether a validated fetch contains the requested record, in any state."""
    return col("outcome").isin("published", "unpublished")


def validate_fetches(fetches: DataFrame, schema: str = FULL_RECORD_SCHEMA) -> DataFrame:
    """Add the parsed `record`, its `state`, and the `outcome` of each fetch.

    A successful fetch is 'published' or 'unpublished'. Otherwise the outcome is the first failed
    check: 'not_fetched', 'http_error', 'unreadable', 'wrong_id' or 'no_year'.
    """
    return with_parsed_record(fetches, schema, _is_http_ok()).withColumn(
        "outcome", _classify_outcome()
    )


def get_latest_fetches(
    requested: DataFrame, fetches: DataFrame, schema: str = FULL_RECORD_SCHEMA
) -> DataFrame:
    """Join each requested `cve_id` and `record_link` to its latest fetch and validate it.

    A failed fetch never falls back to an older one, which may predate the announced change.
    The latest fetches are selected using only the key and ordering columns, so only their bodies
    are sorted and parsed.
    """
    join_keys = ["cve_id", "record_link"]
    requested = requested.select(*join_keys)
    attempts = lookup_join(
        fetches.select(*join_keys, *FETCH_ORDER), requested, join_keys, "left_semi"
    )
    latest_keys = last_per_key(attempts, join_keys, FETCH_ORDER).select(
        *join_keys, "fetch_id"
    )
    latest = lookup_join(
        fetches, latest_keys, latest_keys.columns, "left_semi"
    ).dropDuplicates(join_keys)
    return validate_fetches(requested.join(latest, join_keys, "left"), schema)


def resolve_linked_files(requested: DataFrame) -> DataFrame:
    """Return the requested ids whose `record_link` points to a record file, with its `file_path`."""
    file_path = regexp_extract("record_link", "(?:^|/)(cves/.*)", 1).alias("file_path")
    return requested.select("cve_id", "record_link", file_path).filter(
        folder_year().isNotNull()
    )


def fetches_from_tree(linked_files: DataFrame, files: DataFrame) -> DataFrame:
    """Build `record_fetches` rows for the output of `resolve_linked_files`.

    Bodies are read from an up-to-date copy of the record tree instead of being downloaded.
    """
    matched = lookup_join(linked_files, files, ["file_path"], "inner")
    return matched.select(
        xxhash64("cve_id", "record_link").alias("fetch_id"),
        "cve_id",
        "record_link",
        col("modified_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        "body",
    )


def flatten_fetches(validated: DataFrame, max_description_chars: int = 0) -> DataFrame:
    """Flatten validated fetches, keeping their metadata and, for failed fetches only, the `body`."""
    with_failed_body = validated.withColumn(
        "bad_body", when(~is_successful(), col("body"))
    )
    flattened = flatten(
        with_failed_body, [*RECEIPT_COLUMNS, "bad_body"], max_description_chars
    )
    return flattened.withColumnRenamed("bad_body", "body")


def get_failed_fetches(flattened: DataFrame) -> DataFrame:
    """Return the quarantine rows for failed fetches."""
    return flattened.filter(~is_successful()).select("cve_id", *RECEIPT_COLUMNS, "body")


def build_edits(
    flattened: DataFrame,
    catalog_index: DataFrame | None,
    bands: Bands,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build at most one dataset row per fetched id, flagging unpublished records as `withdrawn`."""
    flagged = flag_exploited(
        flattened.filter(is_successful()), catalog_index, unique_ids=True
    )
    withdrawn = (col("outcome") == "unpublished").alias("withdrawn")
    return flagged.withColumn("shard", bands.of_id()).select(
        *STORED_COLUMNS, withdrawn, *keep
    )


def _is_http_ok() -> Column:
    return col("http_status").eqNullSafe(200)


@built_once
def _classify_outcome() -> Column:
    return first_true_key(
        {
            "not_fetched": col("fetch_id").isNull(),
            "http_error": ~_is_http_ok(),
            "unreadable": col("record").isNull(),
            "wrong_id": col("record_id") != col("cve_id"),
            "no_year": id_year("cve_id").isNull(),
            "published": is_published(),
        },
        otherwise="unpublished",
    )
