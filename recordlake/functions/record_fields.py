"""Extract the fields of the flat dataset from a CVE JSON 5 record.

A record has one container from its publisher (the CNA) and any number from other providers (ADPs).
These functions read the `record` column, parsed with a schema from `record_schema`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    is_variant_null,
    json_object_keys,
    lit,
    map_entries,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from recordlake.functions.dates import day_text
from recordlake.functions.documents import flatten_nested_arrays, variant_to_text
from recordlake.functions.expressions import built_once, collection_literal, let
from recordlake.functions.text import (
    WHITESPACE_PATTERN,
    blank_as_null,
    cleaned,
    full_match,
    null_as_blank,
)

# Short names of the two ADPs that need special handling: one adds CVSS scores and SSVC decisions,
# and the other's update date reflects a bulk migration rather than a content change.
ENRICHER_PROVIDER = "CISA-ADP"
MIGRATION_PROVIDER = "CVE"

# Maps each CVSS block key to its version, in order of preference.
SCORE_VERSIONS = {
    "cvssV4_0": "4.0",
    "cvssV3_1": "3.1",
    "cvssV3_0": "3.0",
    "cvssV2_0": "2.0",
}

# Maps each SSVC output column to its source decision point.
SSVC_DECISION_POINTS = {
    "ssvc_exploitation": "exploitation",
    "ssvc_automatable": "automatable",
    "ssvc_technical_impact": "technical impact",
}

# The CWE ID format, and the case variants of the placeholder for an unknown name.
WEAKNESS_PATTERN = "CWE-[0-9]+"
NOT_APPLICABLE = ("n/a", "n/A", "N/a", "N/A")

# Container schema fragments. Each job declares the ones it reads, and the parser skips the rest.
_CVSS_BLOCK_SCHEMA = "struct<version: string, baseScore: variant, vectorString: string>"
_CVSS_BLOCK_FIELDS = ", ".join(f"{key}: {_CVSS_BLOCK_SCHEMA}" for key in SCORE_VERSIONS)
PROVIDER_FIELDS = "providerMetadata: struct<shortName: string, dateUpdated: string>"
TEXT_FIELDS = "title: string, descriptions: array<struct<lang: string, value: string>>"
METRIC_FIELDS = f"""metrics: array<struct<{_CVSS_BLOCK_FIELDS},
    other: struct<type: string, content: struct<options: array<map<string, string>>>>>>"""
WEAKNESS_FIELDS = (
    "problemTypes: array<struct<descriptions: array<struct<cweId: string>>>>"
)
APPLICABILITY_FIELDS = """cpeApplicability: array<struct<nodes: array<struct<
    cpeMatch: array<struct<criteria: string>>>>>>"""
PRODUCT_FIELDS = f"""affected: array<struct<vendor: string, product: string, cpes: array<string>>>,
    {APPLICABILITY_FIELDS}"""
REPLACEMENT_FIELDS = "replacedBy: array<string>"


def record_schema(*fragments: str) -> str:
    """Build a record schema whose containers have `PROVIDER_FIELDS` and the given fragments."""
    container_schema = f"struct<{', '.join((PROVIDER_FIELDS, *fragments))}>"
    return f"""cveMetadata: struct<cveId: string, state: string, assignerShortName: string,
            datePublished: string, dateUpdated: string>,
        containers: struct<cna: {container_schema}, adp: array<{container_schema}>>"""


HEADER_SCHEMA = "cveMetadata: struct<cveId: string, state: string>"
FULL_RECORD_SCHEMA = record_schema(
    TEXT_FIELDS, METRIC_FIELDS, WEAKNESS_FIELDS, PRODUCT_FIELDS
)


def metadata_field(name: str) -> Column:
    """Return the raw value of a cveMetadata field, or '' if it is missing."""
    return null_as_blank(f"record.cveMetadata.{name}")


def cna_container() -> Column:
    return col("record.containers.cna")


def adp_containers() -> Column:
    """Return the ADP containers, with null in place of each malformed element."""
    return flatten_nested_arrays(col("record.containers.adp"))


def all_containers() -> Column:
    """Return the CNA container (null if missing), followed by all non-null ADP containers."""
    return concat(array(cna_container()), array_compact(adp_containers()))


def enricher_container() -> Column:
    """Return the first ADP container from `ENRICHER_PROVIDER`, or null."""
    return get("record.containers.adp", _enricher_index())


@built_once
def assigner() -> Column:
    return cleaned("record.cveMetadata.assignerShortName")


@built_once
def title() -> Column:
    return cleaned(cna_container().title)


@built_once
def english_description() -> Column:
    """Concatenate the CNA's descriptions in any English locale into a single line."""
    english = F.filter(
        cna_container().descriptions,
        lambda description: description.lang.rlike("^[eE][nN]"),
    )
    return cleaned(concat_ws(" ", english["value"]))


@built_once
def publisher_update_day() -> Column:
    """Return the latest provider update date, excluding bulk migrations, or '' if there is none."""
    providers = F.filter(
        adp_containers().providerMetadata,
        lambda adp: ~adp.shortName.eqNullSafe(MIGRATION_PROVIDER),
    )
    timestamps = concat(
        array(cna_container().providerMetadata.dateUpdated), providers.dateUpdated
    )
    return array_max(transform(timestamps, day_text))


def migration_days() -> Column:
    """Return the dates on which a bulk migration updated the record."""
    migrations = F.filter(
        adp_containers().providerMetadata,
        lambda adp: adp.shortName == MIGRATION_PROVIDER,
    )
    return array_remove(transform(migrations.dateUpdated, day_text), "")


@built_once
def dates() -> Column:
    """Return a struct of date_published and date_updated, the latter '' if they are equal.

    The record-level update date often comes from a bulk migration, so it is only a fallback.
    """

    def build_struct(source_dates: Column) -> Column:
        updated = coalesce(
            blank_as_null(source_dates.updated), day_text(metadata_field("dateUpdated"))
        )
        return struct(
            source_dates.published.alias("date_published"),
            when(updated != source_dates.published, updated)
            .otherwise("")
            .alias("date_updated"),
        )

    published = day_text(metadata_field("datePublished")).alias("published")
    return let(struct(published, publisher_update_day().alias("updated")), build_struct)


def score_blocks(container: Column) -> Column:
    """Return a container's CVSS blocks that have a base score, in order of preference.

    Each element is a struct of the `block` and its JSON `key`. Returns null if metrics are missing.
    """

    def get_scored_blocks(blocks: Column, key: Column) -> Column:
        with_score = F.filter(blocks, lambda block: block.baseScore.isNotNull())
        non_null_blocks = F.filter(
            with_score, lambda block: ~is_variant_null(block.baseScore)
        )
        return transform(
            non_null_blocks,
            lambda block: struct(block.alias("block"), key.alias("key")),
        )

    blocks_by_version = array(*(container.metrics[key] for key in SCORE_VERSIONS))
    return flatten(
        zip_with(blocks_by_version, lit(list(SCORE_VERSIONS)), get_scored_blocks)
    )


@built_once
def best_scores() -> Column:
    """Return the preferred `score_blocks` element, or null, for the CNA and for the enricher."""

    def get_preferred_score(container: Column) -> Column:
        return when(size(container.metrics) > 0, get(score_blocks(container), 0))

    return transform(array(cna_container(), enricher_container()), get_preferred_score)


@built_once
def cvss() -> Column:
    """Return a struct of the four CVSS columns, preferring any CNA score over the enricher's."""

    def build_struct(candidates: Column) -> Column:
        source = when(candidates[0].isNotNull(), "cna").when(
            candidates[1].isNotNull(), "cisa-adp"
        )
        selected = coalesce(candidates[0], candidates[1])
        default_version = collection_literal(SCORE_VERSIONS, "map<string, string>")[
            selected.key
        ]
        return struct(
            cleaned(
                coalesce(blank_as_null(selected.block.version), default_version)
            ).alias("cvss_version"),
            null_as_blank(variant_to_text(selected.block.baseScore)).alias(
                "cvss_base_score"
            ),
            cleaned(selected.block.vectorString).alias("cvss_vector"),
            null_as_blank(source).alias("cvss_source"),
        )

    return let(best_scores(), build_struct)


@built_once
def ssvc() -> Column:
    """Return a struct of the three SSVC columns from the enricher's first SSVC metric.

    Decision points are matched ignoring case and surrounding whitespace. If one is repeated, its
    last value is used.
    """

    def build_struct(entries: Column) -> Column:
        def get_last_value(decision_point: str) -> Column:
            key_pattern = (
                f"(?i){WHITESPACE_PATTERN}*{decision_point}{WHITESPACE_PATTERN}*"
            )
            matches = F.filter(
                entries, lambda entry: full_match(entry.key, key_pattern)
            )
            return cleaned(try_element_at(matches["value"], lit(-1)))

        return struct(
            *(
                get_last_value(point).alias(name)
                for name, point in SSVC_DECISION_POINTS.items()
            )
        )

    return let(_triage_entries(), build_struct)


@built_once
def weakness_ids() -> Column:
    """Return the distinct CWE IDs across all containers, in first-seen order."""
    raw_ids = flatten_nested_arrays(
        all_containers(), "problemTypes", "descriptions"
    ).cweId
    pattern = rf"^{WHITESPACE_PATTERN}*({WEAKNESS_PATTERN}){WHITESPACE_PATTERN}*\z"
    return _distinct_excluding(
        transform(raw_ids, lambda text: regexp_extract(text, pattern, 1))
    )


@built_once
def affected(field: str) -> Column:
    """Return the CNA's distinct affected 'vendor' or 'product' names, excluding placeholders."""
    return _distinct_excluding(
        transform(flatten_nested_arrays(cna_container().affected[field]), cleaned),
        *NOT_APPLICABLE,
    )


@built_once
def product_identifiers() -> Column:
    """Return the distinct CPE names across all containers, in first-seen order."""

    def extract_cpes(container: Column) -> Column:
        return concat(
            flatten_nested_arrays(container.affected, "cpes"),
            flatten_nested_arrays(
                container.cpeApplicability, "nodes", "cpeMatch"
            ).criteria,
        )

    return _distinct_excluding(
        transform(flatten(transform(all_containers(), extract_cpes)), cleaned)
    )


def replacement_id() -> Column:
    """Return the first non-empty ID in the CNA's `replacedBy` list, or null."""
    return get(_distinct_excluding(cna_container().replacedBy), 0)


def _triage_entries() -> Column:
    """Return the key-value entries of the SSVC options, in document order.

    The permissive parser used for malformed documents sorts each object's keys. For the rare
    option with multiple keys, the original order is therefore read from the `body` column.
    """
    other_metrics = enricher_container().metrics.other
    metric_index = _index_of(other_metrics["type"], "ssvc")

    def get_entries(option: Column, option_index: Column) -> Column:
        template = "$.containers.adp[%d].metrics[%d].other.content.options[%d]"
        path = format_string(template, _enricher_index(), metric_index, option_index)
        keys = json_object_keys(call_function("get_json_object", col("body"), path))
        ordered_entries = transform(
            keys, lambda key: struct(key.alias("key"), option[key].alias("value"))
        )
        return coalesce(when(size(option) > 1, ordered_entries), map_entries(option))

    options = get(other_metrics, metric_index).content.options
    return flatten(array_compact(transform(options, get_entries)))


def _enricher_index() -> Column:
    return _index_of(
        col("record.containers.adp.providerMetadata.shortName"), ENRICHER_PROVIDER
    )


def _index_of(values: Column, target: str) -> Column:
    """Return the first 0-based index of `target`, or -1 if absent (`F.get` then returns null)."""
    return (array_position(values, target) - 1).cast("int")


def _distinct_excluding(values: Column, *excluded: str) -> Column:
    """Deduplicate an array in first-seen order, dropping null, empty and `excluded` values."""
    return array_except(
        values, collection_literal([None, "", *excluded], "array<string>")
    )
