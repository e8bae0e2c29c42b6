"""Extract advisory and patch links from records. The flat dataset has no column for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    inline,
    posexplode,
    size,
    sort_array,
)

from recordlake.functions import record_fields as fields
from recordlake.functions.packed import pack
from recordlake.functions.text import blank_as_null, cleaned
from recordlake.operators.records import get_current_records

_REFERENCES_SCHEMA = "references: array<struct<url: string, tags: array<string>>>"


def extract_reference_links(files: DataFrame) -> DataFrame:
    """Return one row per dataset record and distinct `url` across the record's containers.

    `from_cna` is true if the CNA lists the URL, `container_count` is the number of containers that
    list it, and `tags` holds its distinct tags, sorted and packed. URLs are cleaned but not
    normalised.
    """
    reference_lists = fields.all_containers()["references"].alias("lists")
    return (
        get_current_records(
            files, fields.record_schema(_REFERENCES_SCHEMA), reference_lists
        )
        .select("cve_id", posexplode("lists").alias("container_no", "references"))
        .select("cve_id", "container_no", inline("references"))
        .withColumn("url", cleaned("url"))
        .filter(col("url") != "")
        .withColumn("tag", explode_outer("tags"))
        .groupBy("cve_id", "url")
        .agg(
            (F.min("container_no") == 0).alias("from_cna"),
            size(collect_set("container_no")).alias("container_count"),
            pack(sort_array(collect_set(blank_as_null(cleaned("tag"))))).alias("tags"),
        )
    )
