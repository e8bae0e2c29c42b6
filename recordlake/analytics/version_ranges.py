"""Match installed versions against affected ranges, which are only available in the full records.

Any container of a record can list *entries*, each identifying a product by name or CPE. An entry's
status for a version comes from the first range that contains it. If an unparseable range comes
earlier, the status is 'unknown'; if there is neither, the entry's default status applies.
Git commit ranges are skipped, and an entry with only commit ranges is ignored.

A record is *confirmed* if any entry evaluates to 'affected', *cleared* if all applicable entries
evaluate to 'unaffected', and *undecided* otherwise.

Comparing each installation of a popular product with each of its records would be quadratic.
Instead, a sweep line is used: each verdict change becomes a delta at a version, and a running total
over each product's sorted versions gives the counts at each installed version.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    get,
    inline,
    lag,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from recordlake.functions import record_fields as fields
from recordlake.functions.cpe import product_and_version
from recordlake.functions.documents import flatten_nested_arrays
from recordlake.functions.expressions import built_once, let
from recordlake.functions.text import blank_as_null, cleaned
from recordlake.functions.versions import (
    BEFORE_ALL,
    bound_key,
    successor_key,
    version_key,
)
from recordlake.operators.keys import lookup_join
from recordlake.operators.ordering import SplitWindow
from recordlake.operators.records import get_current_records
from recordlake.runtime.scratch import checkpoint_reliably

_AFFECTED_SCHEMA = f"""affected: array<struct<vendor: string, product: string, cpes: array<string>,
    defaultStatus: string, versions: array<struct<version: string, lessThan: string,
        lessThanOrEqual: string, status: string, versionType: string,
        changes: array<struct<at: string, status: string>>>>>>, {fields.APPLICABILITY_FIELDS}"""

# On a range with no upper bound, this version suffix means all earlier versions are included.
_AND_EARLIER_SUFFIX = " and earlier"

_COUNT_COLUMNS = ("named_records", "confirmed_records", "cleared_records")


def match_versions(inventory_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count the published records matching each installation's product, by verdict.

    Records match on vendor and product name, or on CPE vendor and product.
    If the installed version is unparseable, all matching records are undecided.
    """
    output_cols = ["install_id", "asset_id", "vendor", "product", "product_version"]
    join_keys = _product_join_keys(col("vendor"), col("product"), array("cpe"))
    # Unparseable versions sort first, where the running total already counts all matching records.
    sort_key = coalesce(version_key("product_version"), lit(BEFORE_ALL))
    installed_df = checkpoint_reliably(
        inventory_df.select(
            *output_cols, join_keys.alias("keys"), sort_key.alias("at")
        ).distinct()
    )

    window = SplitWindow(by=["keys"], order=["at"])
    deltas_df = checkpoint_reliably(
        _compute_verdict_deltas(
            _match_affected_entries(files_df, installed_df.select("keys").distinct())
        )
        .unionByName(installed_df.select("keys", "at"), allowMissingColumns=True)
        .groupBy("keys", "at")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    totals_df = window.with_running_total(
        window.split(deltas_df), **{name: col(name) for name in _COUNT_COLUMNS}
    )

    matched = col("named_records")
    is_parseable = col("at") != BEFORE_ALL
    confirmed, cleared = (
        when(is_parseable, col(name)).otherwise(0) for name in _COUNT_COLUMNS[1:]
    )
    return lookup_join(installed_df, totals_df, ["keys", "at"]).select(
        *output_cols,
        matched,
        confirmed.alias("confirmed_records"),
        (matched - confirmed - cleared).alias("undecided_records"),
        cleared.alias("cleared_records"),
    )


def find_records_for_version(
    files_df: DataFrame, vendor: str, product: str, version: str, cpe: str = ""
) -> DataFrame:
    """Return the `cve_id` and `verdict` of each record counted for a single installation."""
    join_keys = _product_join_keys(lit(vendor), lit(product), array(lit(cpe)))
    matched_df = _match_affected_entries(
        files_df, files_df.sparkSession.range(1).select(join_keys.alias("keys"))
    )
    target_key = col("at")
    verdict = when(target_key.isNull(), "undecided").otherwise(
        _verdict_at_version(col("entries"), target_key)
    )
    versioned_df = matched_df.withColumn("at", version_key(lit(version)))
    return versioned_df.select("cve_id", verdict.alias("verdict"))


def _match_affected_entries(files_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Join records to products on any of their `keys` and collect the applicable `entries` per pair."""
    affected = array_compact(
        flatten_nested_arrays(fields.all_containers(), "affected")
    ).alias("listed")
    cpes = fields.product_identifiers().alias("cpes")
    records_df = get_current_records(
        files_df, fields.record_schema(_AFFECTED_SCHEMA), affected, cpes
    )

    # Append a null sentinel entry for all of the record's CPEs, including those outside any entry.
    entry, null_entry = col("entry"), lit(None)
    entry_cpes = when(entry.isNull(), col("cpes")).otherwise(entry.cpes)
    join_keys = _product_join_keys(entry.vendor, entry.product, entry_cpes)
    entries_df = records_df.withColumn(
        "entry", explode(concat("listed", array(null_entry)))
    )
    keyed_df = entries_df.select("cve_id", entry, explode(join_keys).alias("key"))
    matched_df = lookup_join(
        keyed_df, products_df.withColumn("key", explode("keys")), ["key"], "inner"
    )
    return matched_df.groupBy("keys", "cve_id").agg(
        collect_set(_parse_affected_entry("entry")).alias("entries")
    )


def _compute_verdict_deltas(matched_df: DataFrame) -> DataFrame:
    """Compute each count's delta (1, 0 or -1) at every version boundary, per record and product."""
    ranges = flatten_nested_arrays(col("entries"), "spans")
    boundaries = concat(
        ranges["start"], ranges["end"], flatten_nested_arrays(ranges, "changes")["at"]
    )
    version_keys = array_union(array_compact(boundaries), array(lit(BEFORE_ALL)))
    verdicts = transform(
        version_keys,
        lambda key: struct(
            key.alias("at"), _verdict_at_version(col("entries"), key).alias("verdict")
        ),
    )
    verdict = col("verdict")
    window = Window.partitionBy("keys", "cve_id").orderBy("at")
    indicators = (
        flag.cast("int")
        for flag in (lit(True), verdict == "confirmed", verdict == "cleared")
    )
    return (
        matched_df.select("keys", "cve_id", inline(verdicts))
        .withColumns(dict(zip(_COUNT_COLUMNS, indicators)))
        .select(
            "keys",
            "at",
            *((col(c) - lag(c, 1, 0).over(window)).alias(c) for c in _COUNT_COLUMNS),
        )
    )


def _verdict_at_version(entries: Column, target_key: Column) -> Column:
    """Return a record's verdict at a version key, given its entries from `_parse_affected_entry`."""

    def get_range_status(version_range: Column) -> Column:
        latest_change = array_max(
            F.filter(version_range.changes, lambda change: change.at <= target_key)
        )
        return when(version_range.unreadable, "unknown").otherwise(
            coalesce(latest_change.status, version_range.status)
        )

    def get_entry_status(entry: Column) -> Column:
        candidate_ranges = F.filter(
            entry.spans,
            lambda r: r.unreadable | ((r.start <= target_key) & (target_key < r.end)),
        )
        return coalesce(let(get(candidate_ranges, 0), get_range_status), entry.default)

    def resolve_verdict(statuses: Column) -> Column:
        all_unaffected = array_distinct(statuses) == array(lit("unaffected"))
        confirmed = when(array_contains(statuses, "affected"), "confirmed")
        return confirmed.when(all_unaffected, "cleared").otherwise("undecided")

    return let(transform(entries, get_entry_status), resolve_verdict)


@built_once
def _parse_affected_entry(name: str) -> Column:
    """Parse an entry into its `default` status and version key `spans`; null if it has only Git ranges."""

    def parse_range(version_range: Column) -> Column:
        version = cleaned(version_range.version)
        less_than, less_than_or_equal = (
            blank_as_null(cleaned(version_range[bound]))
            for bound in ("lessThan", "lessThanOrEqual")
        )
        includes_earlier = (
            less_than.isNull()
            & less_than_or_equal.isNull()
            & version.endswith(_AND_EARLIER_SUFFIX)
        )
        base_key = version_key(regexp_replace(version, rf"{_AND_EARLIER_SUFFIX}\z", ""))
        inclusive_end = when(
            less_than_or_equal.isNotNull(), bound_key(less_than_or_equal)
        ).otherwise(base_key)
        return struct(
            when(includes_earlier, BEFORE_ALL)
            .otherwise(version_key(version))
            .alias("start"),
            when(less_than.isNotNull(), bound_key(less_than))
            .otherwise(successor_key(inclusive_end))
            .alias("end"),
            cleaned(version_range.status).alias("status"),
            transform(
                array_compact(flatten_nested_arrays(version_range.changes)),
                _sortable_status_change,
            ).alias("changes"),
        )

    def flag_unparseable(version_range: Column) -> Column:
        has_invalid_change = exists(
            version_range.changes, lambda change: change.at.isNull()
        )
        return version_range.withField(
            "unreadable",
            version_range.start.isNull()
            | version_range.end.isNull()
            | has_invalid_change,
        )

    entry = col(name)
    all_ranges = array_compact(flatten_nested_arrays(entry.versions))
    non_git_ranges = F.filter(all_ranges, lambda r: cleaned(r.versionType) != "git")
    parsed_entry = struct(
        cleaned(entry.defaultStatus).alias("default"),
        transform(transform(non_git_ranges, parse_range), flag_unparseable).alias(
            "spans"
        ),
    )
    return when(
        entry.isNotNull() & ((size(all_ranges) == 0) | (size(non_git_ranges) > 0)),
        parsed_entry,
    )


def _sortable_status_change(change: Column, place: Column) -> Column:
    """Build a struct that sorts status changes by version, breaking ties by list position."""
    sort_key = version_key(change.at).alias("at")
    status = cleaned(change.status).alias("status")
    return struct(sort_key, place.alias("place"), status)


def _product_join_keys(vendor: Column, product: Column, cpes: Column) -> Column:
    """Build lowercase join keys from the vendor and product names (unless blank or 'n/a') and CPEs."""

    def normalize_name(name: Column) -> Column:
        return nullif(blank_as_null(lower(cleaned(name))), lit("n/a"))

    # Cleaned text never contains a newline, so a name key cannot collide with a CPE key.
    name_key = concat(normalize_name(vendor), lit("\n"), normalize_name(product))
    cpe_keys = transform(
        flatten_nested_arrays(cpes),
        lambda cpe: product_and_version(cleaned(cpe)).product,
    )
    return array_distinct(array_compact(concat(array(name_key), cpe_keys)))
