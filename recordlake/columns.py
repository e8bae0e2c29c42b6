"""Column names of the published tables."""

from collections.abc import Iterable

# The columns of the flat dataset, in output order.
COLUMNS = (
    "cve_id",
    "assigner_short_name",
    "date_published",
    "date_updated",
    "title",
    "description_en",
    "cvss_version",
    "cvss_base_score",
    "cvss_vector",
    "cvss_source",
    "cwe_ids_all",
    "cisa_kev",
    "kev_date_added",
    "ssvc_exploitation",
    "ssvc_automatable",
    "ssvc_technical_impact",
    "vendors",
    "products",
    "cpes",
)
STORED_COLUMNS = (*COLUMNS, "shard")
DATE_COLUMNS = ("date_published", "date_updated", "kev_date_added")
LIST_COLUMNS = ("cwe_ids_all", "vendors", "products", "cpes")
CVSS_COLUMNS = ("cvss_version", "cvss_base_score", "cvss_vector", "cvss_source")
SSVC_COLUMNS = ("ssvc_exploitation", "ssvc_automatable", "ssvc_technical_impact")
KEV_COLUMNS = ("cisa_kev", "kev_date_added")

# The columns of a daily change file, in output order.
CHANGE_COLUMNS = ("cve_id", "change_type", "date_updated", "shard", "run_utc")
CHANGE_TYPES = ("added", "updated", "removed")


def string_schema(col_names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each of `col_names`."""
    return ", ".join(f"{name} string" for name in col_names)
