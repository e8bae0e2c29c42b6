"""Graph analyses of transitive links between records and between vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
)

from recordlake.functions import record_fields as fields
from recordlake.functions.expressions import first_true_key
from recordlake.functions.ids import extract_cve_ids
from recordlake.functions.packed import unpack
from recordlake.operators.graphs import (
    connected_components,
    deduplicate_edges,
    resolve_chains,
)
from recordlake.operators.keys import last_per_key, lookup_join
from recordlake.operators.records import REJECTED, is_published, get_readable_records
from recordlake.runtime.scratch import checkpoint_reliably


def resolve_replaced_ids(files: DataFrame) -> DataFrame:
    """Resolve each rejected id to the final id in its replacement chain.

    The `outcome` is 'published' if the final record is published, 'dead_end' if it is not,
    'unknown' if no record has the final id, and 'ring' if the chain contains a cycle.
    """
    records = get_readable_records(
        files, fields.record_schema(fields.REPLACEMENT_FIELDS)
    )
    candidates = records.filter(col("cve_id") != "").select(
        "cve_id", "file_path", "state", fields.replacement_id().alias("target")
    )
    deduplicated = checkpoint_reliably(
        last_per_key(candidates, ["cve_id"], [is_published(), "file_path"]).drop(
            "file_path"
        )
    )
    rejected = deduplicated.filter(col("state") == REJECTED).selectExpr(
        "cve_id AS origin", "target"
    )
    has_target = col("target").isNotNull()
    resolved = resolve_chains(rejected.filter(has_target)).unionByName(
        rejected.filter(~has_target).withColumns(
            {"target": col("origin"), "hops": lit(0)}
        )
    )
    outcome = first_true_key(
        {
            "ring": ~has_target,
            "unknown": col("state").isNull(),
            "published": is_published(),
        },
        otherwise="dead_end",
    )
    return lookup_join(
        resolved,
        deduplicated.select(col("cve_id").alias("target"), "state"),
        ["target"],
    ).select(
        col("origin").alias("cve_id"),
        outcome.alias("outcome"),
        col("target").alias("final_id"),
        col("hops").cast("int"),
    )


def group_related_records(cves: DataFrame) -> DataFrame:
    """Find connected components of CVEs linked by description mentions, labelled by minimum id."""
    mentions = cves.filter(col("description_en").contains("CVE-")).select(
        col("cve_id").alias("a"), explode(extract_cve_ids("description_en")).alias("b")
    )
    existing_ids = cves.select(col("cve_id").alias("b"))
    edges = checkpoint_reliably(
        deduplicate_edges(lookup_join(mentions, existing_ids, ["b"], "left_semi"))
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("link_count"))
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(components.join(degrees, "node"), groups, ["component"]).select(
        col("node").alias("cve_id"), "group_id", "group_size", "link_count"
    )


def cluster_vendors(cves: DataFrame) -> DataFrame:
    """Cluster vendors that share vulnerabilities, using the minimum vendor name as the cluster id.

    Linking each row's vendors to its minimum vendor gives the same connected components as linking
    all pairs. Each row is also attributed to that vendor, so it counts once in its cluster.
    """
    edges = checkpoint_reliably(
        cves.select(unpack(lower("vendors")).alias("listed"))
        .withColumn("a", array_min("listed"))
        .select("a", explode_outer("listed").alias("b"))
        .groupBy("a", "b")
        .agg(count_if(col("a") == col("b")).alias("own_rows"))
        .filter(col("b").isNotNull())
    )
    vendors = (
        edges.groupBy(col("b").alias("node"))
        .agg(F.sum("own_rows").alias("own_rows"))
        .join(connected_components(edges.select("a", "b")), "node")
    )
    clusters = vendors.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("own_rows").alias("cluster_records"),
    )
    return lookup_join(vendors, clusters, ["component"]).select(
        col("node").alias("vendor"), "cluster_id", "cluster_size", "cluster_records"
    )
