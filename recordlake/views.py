"""Spark SQL temporary views over an edition of the dataset."""

from recordlake.operators.run_log import parse_run_log
from recordlake.operators.shard_files import to_typed_rows
from recordlake.sinks.data_folder import RUN_LOG, Edition
from recordlake.sources.files import read_change_files, read_lines


def register_views(edition: Edition) -> None:
    """Create the temporary views `cves` (typed), `cves_text` (as stored), `changes` and `runs`."""
    spark = edition.folder.spark
    change_files = list(edition.change_files().values())
    views = {
        "cves": to_typed_rows(edition.rows()),
        "cves_text": edition.rows(),
        "changes": read_change_files(spark, change_files),
        "runs": parse_run_log(read_lines(spark, edition.output_path(RUN_LOG))),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
