"""Decode CVSS vectors, SSVC triage decisions and CPE names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from recordlake.columns import SSVC_COLUMNS
from recordlake.functions.cpe import parse_cpe
from recordlake.functions.expressions import first_true_key
from recordlake.functions.packed import is_truncated, unpack
from recordlake.functions.scores import is_exploited, extract_vector_metric

# Output columns mapped to CVSS metric codes. CVSS v4 prefixes the impact metrics with V.
_ATTACK_METRICS = {
    "attack_vector": "AV",
    "attack_complexity": "AC",
    "privileges_required": "PR",
    "user_interaction": "UI",
}
_IMPACT_METRICS = {"confidentiality": "C", "integrity": "I", "availability": "A"}


def decode_cvss_vectors(cves: DataFrame) -> DataFrame:
    """Parse each CVSS vector into metric columns.

    `remote_easy` flags low-complexity network attacks that need no privileges or user interaction.
    `total_compromise` also requires high confidentiality, integrity and availability impact.
    """

    def extract_metric(code: str) -> Column:
        return extract_vector_metric("cvss_vector", code)

    attack_cols = [
        extract_metric(code).alias(column) for column, code in _ATTACK_METRICS.items()
    ]
    impact_cols = [
        coalesce(extract_metric(code), extract_metric(f"V{code}")).alias(column)
        for column, code in _IMPACT_METRICS.items()
    ]
    decoded = cves.filter(col("cvss_vector") != "").select(
        "cve_id", *attack_cols, *impact_cols
    )
    is_remote_easy = _columns_equal(list(_ATTACK_METRICS), ["N", "L", "N", "N"])
    all_impacts_high = _columns_equal(list(_IMPACT_METRICS), ["H", "H", "H"])
    flags = {
        "remote_easy": is_remote_easy,
        "total_compromise": is_remote_easy & all_impacts_high,
    }
    return decoded.withColumns(flags)


def is_triaged() -> Column:
    return concat(*SSVC_COLUMNS) != ""


def triage_records(cves: DataFrame) -> DataFrame:
    """Assign triage levels, and flag patch priorities and conflicts between SSVC and KEV status."""
    act_now = _columns_equal(list(SSVC_COLUMNS), ["active", "yes", "total"])
    level = first_true_key(
        {"act_now": act_now, "triaged": is_triaged()}, otherwise="untriaged"
    )
    exploitation = col("ssvc_exploitation")
    is_understated = exploitation.isin("none", "poc")
    is_overstated = exploitation == "active"
    return cves.select(
        "cve_id",
        level.alias("triage"),
        (act_now | is_exploited()).alias("patch_first"),
        when(is_exploited(), is_understated)
        .otherwise(is_overstated)
        .alias("signals_conflict"),
    )


def decode_cpes(cves: DataFrame) -> DataFrame:
    """Return one row per CVE and CPE name, with the parsed fields if the CPE is valid."""
    return (
        cves.filter(col("cpes") != "")
        .withColumn("list_cut", is_truncated("cpes"))
        .select("cve_id", "list_cut", explode(unpack("cpes")).alias("cpe"))
        .withColumn("fields", parse_cpe("cpe"))
        .withColumn("is_valid", col("fields").isNotNull())
        .select("cve_id", "cpe", "is_valid", "fields.*", "list_cut")
    )


def _columns_equal(columns: list[str], values: list[str]) -> Column:
    """Check that each column equals its corresponding value. The result is never null."""
    return array(*columns) == lit(values)
