"""Full rebuild of the dataset from the record tree."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from recordlake.columns import STORED_COLUMNS
from recordlake.functions.bands import Bands
from recordlake.functions.expressions import first_true_key
from recordlake.functions.ids import id_year
from recordlake.functions.record_fields import HEADER_SCHEMA
from recordlake.operators.catalog import flag_exploited
from recordlake.operators.flatten import RECORD_COLUMNS, flatten
from recordlake.operators.keys import last_per_key
from recordlake.operators.records import folder_year, get_published_records, scan_tree
from recordlake.plans.options import Feeds, Options
from recordlake.runtime.scratch import Scratch
from recordlake.runtime.session import run_concurrently
from recordlake.runtime.totals import (
    resolve_value_counts,
    value_counts_agg,
    write_with_metrics,
)
from recordlake.sinks.data_folder import Draft, Edition
from recordlake.state import DESCRIPTION_CHARS_KEY, PARTIAL_KEY, UNFLAGGED_KEY

REJECTED_FILES_PATH = "quarantine/files"


def rebuild(
    draft: Draft, feeds: Feeds, catalog_index: DataFrame | None, options: Options
) -> tuple[Counter, dict[int, int]]:
    """Replace the draft's dataset. Return the 'added' count and published counts per year folder.

    The tree is parsed once into a scratch table that feeds both the dataset and the quarantine.
    Counts are collected during that write. Only flattened rows are shuffled.
    """
    spark = draft.folder.spark
    is_valid = col("problem").isNull()
    files = read_first_records(feeds, options.limit) if options.limit else feeds.tree()
    year = when(~col("problem").eqNullSafe("unreadable"), col("folder_year"))
    with Scratch(spark) as scratch:
        flattened_df, metrics = write_with_metrics(
            scratch.table,
            flatten_tree(files, options.max_description_chars),
            added=count_if(is_valid),
            years=value_counts_agg(year),
        )
        rejected_df = flattened_df.filter(~is_valid).select(
            "file_path", "problem", "body"
        )
        dataset_df = build_dataset_rows(flattened_df, catalog_index, options.bands)
        run_concurrently(
            spark,
            lambda: draft.replace_dataset(
                dataset_df, metrics["added"], options.piece_rows
            ),
            lambda: draft.write_table(REJECTED_FILES_PATH, rejected_df),
        )
        counts_by_year = resolve_value_counts(metrics["years"], flattened_df, year)
    state_updates = {
        DESCRIPTION_CHARS_KEY: options.max_description_chars,
        PARTIAL_KEY: bool(options.limit),
        UNFLAGGED_KEY: catalog_index is None,
    }
    draft.state = draft.state.with_bands(options.bands).updated(state_updates)
    return Counter(added=metrics["added"]), counts_by_year


def read_rejected_files(edition: Edition) -> DataFrame:
    """Read the files quarantined by the last rebuild, with the reason in `problem`."""
    return edition.table(
        REJECTED_FILES_PATH, "file_path string, problem string, body string"
    )


def flatten_tree(files: DataFrame, max_description_chars: int = 0) -> DataFrame:
    """Return one flattened row per published record or unreadable record file.

    Rejected rows keep their `body` and have `problem` set to 'unreadable', or to 'no_year' if
    the id has no year from which to derive a shard.
    """
    problem = first_true_key(
        {"unreadable": col("record").isNull(), "no_year": id_year("cve_id").isNull()}
    )
    validated_df = (
        scan_tree(files)
        .filter(col("status").isin("published", "unreadable"))
        .withColumn("problem", problem)
        .withColumn("bad_body", when(col("problem").isNotNull(), col("body")))
    )
    extra_cols = ["file_path", "folder_year", "problem", "bad_body"]
    return flatten(validated_df, extra_cols, max_description_chars).withColumnRenamed(
        "bad_body", "body"
    )


def build_dataset_rows(
    flattened_df: DataFrame, catalog_index: DataFrame | None, bands: Bands
) -> DataFrame:
    """Build the dataset from a flattened tree, deduplicating by id and keeping the last path."""
    valid_df = flattened_df.filter(col("problem").isNull()).select(
        "file_path", *RECORD_COLUMNS
    )
    flagged_df = flag_exploited(
        last_per_key(valid_df, ["cve_id"], ["file_path"]),
        catalog_index,
        unique_ids=True,
    )
    return flagged_df.withColumn("shard", bands.of_id()).select(*STORED_COLUMNS)


def read_first_records(feeds: Feeds, limit: int) -> DataFrame:
    """Read the tree up to its `limit`-th valid record, as ordered by folder year and path.

    To avoid a full scan in trial runs, file counts are used to estimate how many year folders
    are needed. The scan widens only if those folders contain too few valid records.
    """
    year, paths = folder_year(), feeds.paths()

    def read_matching_files(condition: Column) -> DataFrame:
        return feeds.tree(paths.filter(condition)).filter(condition)

    position = struct(year.alias("year"), "file_path")
    file_counts = sorted(paths.filter(year.isNotNull()).groupBy(year).count().collect())
    files_seen, files_needed = 0, 2 * limit
    for last_year, file_count in file_counts:
        files_seen += file_count
        if files_seen < files_needed and last_year != file_counts[-1][0]:
            continue
        valid_df = get_published_records(
            read_matching_files(year <= last_year), HEADER_SCHEMA
        ).filter(id_year("cve_id").isNotNull())
        head_df = (
            valid_df.select(position.alias("position")).orderBy("position").limit(limit)
        )
        record_count, cutoff = head_df.agg(count("*"), F.max("position")).first()
        if record_count == limit:
            in_last_year = (year == cutoff.year) & (
                col("file_path") <= cutoff.file_path
            )
            return read_matching_files((year < cutoff.year) | in_last_year)
        files_needed = 4 * files_seen
    return feeds.tree(paths)
