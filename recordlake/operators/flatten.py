"""Flatten parsed records into rows of string columns, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode, size

from recordlake.columns import COLUMNS, KEV_COLUMNS
from recordlake.functions import record_fields as fields
from recordlake.functions.documents import leaf_number
from recordlake.functions.packed import LIST_CAP, pack, pack_capped
from recordlake.functions.text import cleaned, null_as_blank, truncate_text

# Dataset columns derived from the record; the other two come from the KEV catalog.
RECORD_COLUMNS = tuple(name for name in COLUMNS if name not in KEV_COLUMNS)


def flatten(
    records: DataFrame,
    keep: Sequence[str] = (),
    max_description_chars: int = 0,
    max_cpes: int = LIST_CAP,
) -> DataFrame:
    """Return one row per record with the `keep` columns followed by `RECORD_COLUMNS`.

    `records` must have `cve_id`, `body` and the parsed `record`. Missing values become ''. Columns
    that are not selected downstream are pruned and never computed.
    """
    extracted = records.select(
        *keep,
        "cve_id",
        fields.assigner().alias("assigner_short_name"),
        fields.title().alias("title"),
        fields.english_description().alias("description_en"),
        pack(fields.weakness_ids()).alias("cwe_ids_all"),
        pack(fields.affected("vendor")).alias("vendors"),
        pack(fields.affected("product")).alias("products"),
        pack_capped(fields.product_identifiers(), max_cpes).alias("cpes"),
        fields.dates().alias("dates"),
        fields.cvss().alias("cvss"),
        fields.ssvc().alias("ssvc"),
    )
    return (
        extracted.select("*", "dates.*", "cvss.*", "ssvc.*")
        .withColumn(
            "description_en", truncate_text("description_en", max_description_chars)
        )
        .select(*keep, *RECORD_COLUMNS)
    )


def best_metric_per_publisher(records: DataFrame) -> DataFrame:
    """Return each container's preferred score, including scores omitted from the flattened row.

    `container_no` is 0 for the CNA container; ADP containers are numbered from 1.
    """
    containers = records.select(
        "file_path",
        posexplode(fields.all_containers()).alias("container_no", "container"),
    )
    container = col("container")
    best_metric = get("blocks", 0)
    return (
        containers.withColumn("blocks", fields.score_blocks(container))
        .filter(size("blocks") > 0)
        .select(
            "file_path",
            "container_no",
            null_as_blank(container.providerMetadata.shortName).alias("short_name"),
            best_metric.key.alias("block_key"),
            leaf_number(best_metric.block.baseScore).alias("base_score"),
            cleaned(best_metric.block.vectorString).alias("cvss_vector"),
            size("blocks").alias("block_count"),
        )
    )
