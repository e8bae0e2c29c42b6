"""Parse the human-readable run log into a DataFrame."""

import re
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, replace

from recordlake.columns import CHANGE_TYPES
from recordlake.state import RUN_LINE_TEMPLATE, SUPPRESSION_NOTE

# Regex for each field of a run line, in order of appearance.
_RUN_FIELDS = {
    "day": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "mode": "full|delta",
    "added": "[0-9]+",
    "updated": "[0-9]+",
    "removed": "[0-9]+",
    "total_rows": "[0-9]{1,3}(?:,[0-9]{3})*",
}
_RUN_PATTERN = r"^{}(?:{})?\z".format(
    "".join(
        re.escape(text) + (f"({_RUN_FIELDS[name]})" if name else "")
        for text, name, _, _ in Formatter().parse(RUN_LINE_TEMPLATE)
    ),
    re.escape(SUPPRESSION_NOTE),
)


def parse_run_log(lines: DataFrame) -> DataFrame:
    """Parse run lines into columns, skipping headings, comments and truncated lines."""
    fields = {
        name: regexp_extract("line_text", _RUN_PATTERN, group)
        for group, name in enumerate(_RUN_FIELDS, start=1)
    }
    counts = (
        replace(fields[name], lit(",")).try_cast("bigint").alias(name)
        for name in (*CHANGE_TYPES, "total_rows")
    )
    return lines.filter(col("line_text").rlike(_RUN_PATTERN)).select(
        "line_no",
        "line_text",
        fields["day"].alias("run_day"),
        fields["mode"].alias("run_mode"),
        *counts,
        col("line_text").endswith(SUPPRESSION_NOTE).alias("suppressed"),
    )
