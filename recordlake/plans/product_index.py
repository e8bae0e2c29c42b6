"""An inverted index from product names and identifiers to record ids, stored in the data folder.

Once a folder has an index, every run updates it in the same commit as the dataset. A delta run
diffs the old and new terms of the changed records and writes only that diff, so its cost scales
with the number of changes rather than the dataset size. After `MAX_TABLES` tables accumulate (about
a month of daily runs), they are compacted into one.

Tables are partitioned by a hash bucket of the term and range-sorted by term and id. A search
therefore reads one bucket per term, and a skewed term, such as a product in a third of all records,
is spread across many tasks and files.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    lower,
    pmod,
    struct,
    transform,
)

from recordlake.analytics.search import find_by_product
from recordlake.functions.cpe import product_and_version
from recordlake.functions.packed import unpack
from recordlake.operators.keys import last_per_key, lookup_join
from recordlake.operators.merge import filter_stored_by_ids
from recordlake.runtime.scratch import Scratch, checkpoint_reliably
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks.data_folder import DataFolder, Draft, Edition

# The state key that holds the number of buckets.
BUCKETS_KEY = "product_index_buckets"

MAX_TABLES = 31

_TABLE_PREFIX = "product_index_"
_KEY_COLUMNS = ["kind", "term", "cve_id"]
_SCHEMA = (
    "kind string, term string, cve_id string, since int, is_listed boolean, bucket int"
)
_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 16
_MAX_BUCKETS = 4096


def extract_product_terms(rows: DataFrame) -> DataFrame:
    """Return the distinct `kind`, lowercase `term` and `cve_id` entries for the dataset rows.

    Each product is a term of kind 'name', and each valid CPE's `vendor:product` one of kind 'cpe'.
    """
    terms_by_kind = {
        "name": transform(unpack("products"), lambda name: lower(name)),
        "cpe": transform(unpack("cpes"), lambda cpe: product_and_version(cpe).product),
    }
    term_structs = (
        struct(
            lit(kind).alias("kind"), array_distinct(array_compact(terms)).alias("terms")
        )
        for kind, terms in terms_by_kind.items()
    )
    terms_df = rows.select("cve_id", inline(array(*term_structs)))
    return terms_df.select("kind", explode("terms").alias("term"), "cve_id")


def create_index(folder: DataFolder) -> Edition:
    """Index the current dataset. Subsequent runs maintain the index automatically."""
    draft = folder.current().draft()
    _build_index(draft)
    return draft.commit()


def has_index(edition: Edition) -> bool:
    return bool(_list_index_tables(edition))


def rebuild_if_replaced(draft: Draft) -> None:
    """Rebuild an existing index if the draft's dataset has been fully overwritten."""
    if draft.is_replaced and has_index(draft):
        _build_index(draft)


def update(draft: Draft, changes: DataFrame) -> None:
    """Record the postings that `changes` add or remove. Must run before the changes are merged."""
    content_changes = changes.filter(~col("flags_only"))
    old_terms = extract_product_terms(
        filter_stored_by_ids(content_changes, draft.rows_near(content_changes))
    )
    new_terms = extract_product_terms(
        content_changes.filter(col("change_type") != "removed")
    )
    signed_df = old_terms.withColumn("sign", lit(-1)).union(
        new_terms.withColumn("sign", lit(1))
    )
    diff_df = (
        signed_df.groupBy(*_KEY_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    metadata_cols = lit(draft.number).alias("since"), (col("sign") > 0).alias(
        "is_listed"
    )
    with Scratch(draft.folder.spark) as scratch:
        delta_df, metrics = write_with_metrics(
            scratch.table,
            diff_df.select(*_KEY_COLUMNS, *metadata_cols),
            rows=count("*"),
        )
        if metrics["rows"] and len(_list_index_tables(draft)) < MAX_TABLES:
            _write(draft, delta_df)
        elif metrics["rows"]:
            base, *deltas = _read_index_tables(draft, lit(True))
            _overwrite_index(draft, _merge_index_deltas(base, [*deltas, delta_df]))


def read_postings(edition: Edition) -> DataFrame:
    """Return all postings: `kind`, `term`, `cve_id` and `since`, the edition that added each."""
    base, *deltas = _read_index_tables(edition, lit(True))
    return _merge_index_deltas(base, deltas)


def find(
    edition: Edition, name: str | None = None, cpe_product: str | None = None
) -> DataFrame:
    """Return the `cve_id`s that match a product name or CPE `vendor:product`, ignoring case.

    `by_name` and `by_cpe` indicate which term matched. Only the index is read, not the dataset.
    """

    def matches_term(kind: str, text: str | None) -> Column:
        term = lower(lit(text).cast("string"))
        is_match = (col("kind") == kind) & (col("term") == term)
        return (col("bucket") == _bucket(edition, term)) & is_match

    base, *deltas = _read_index_tables(
        edition, matches_term("name", name) | matches_term("cpe", cpe_product)
    )
    match_flags = (
        bool_or(col("kind") == kind).alias(f"by_{kind}") for kind in ("name", "cpe")
    )
    return _merge_index_deltas(base, deltas).groupBy("cve_id").agg(*match_flags)


def search_products(edition: Edition, search_terms: DataFrame) -> DataFrame:
    """Look up products in bulk and return the `kind`, `term` and `cve_id` of each match.

    `search_terms` can be any size, and has a `kind` ('name' or 'cpe') and a case-insensitive
    `term`. Null, unknown and duplicate terms are ignored. Only the buckets for these terms are
    read, and only the bucket ids are collected to the driver.
    """
    terms = checkpoint_reliably(
        search_terms.select("kind", lower("term").alias("term")).dropna().distinct()
    )
    (buckets,) = terms.agg(collect_set(_bucket(edition, col("term")))).first()
    tables = _read_index_tables(edition, col("bucket").isin(buckets))
    base, *deltas = (
        lookup_join(table, terms, ["kind", "term"], "left_semi") for table in tables
    )
    return _merge_index_deltas(base, deltas).select(*_KEY_COLUMNS)


def extract_inventory_terms(inventory: DataFrame) -> DataFrame:
    """Convert each installation's `product` and `cpe` to `kind`/`term` rows for `search_products`."""
    terms = col("product").alias("name"), product_and_version("cpe").product.alias(
        "cpe"
    )
    return inventory.select(*terms).unpivot([], ["name", "cpe"], "kind", "term")


def verify(edition: Edition, name: str, cpe_vendor: str, cpe_product: str) -> None:
    """Check that an index lookup and a full dataset scan return the same records for a product."""
    index_df = find(edition, name, f"{cpe_vendor}:{cpe_product}")
    scan_df = find_by_product(edition.rows(), name, cpe_vendor, cpe_product).select(
        *index_df.columns
    )
    unmatched_df = (
        index_df.union(scan_df).groupBy(*index_df.columns).count().filter("count = 1")
    )
    if mismatches := unmatched_df.select("cve_id").take(5):
        ids = sorted({cve_id for (cve_id,) in mismatches})
        raise ValueError(
            f"the product index and the dataset disagree about {name}, as in {ids}"
        )


def _list_index_tables(edition: Edition) -> list[str]:
    """Return the index table names, oldest first."""
    return sorted(
        name
        for name in list(edition.manifest.outputs)
        if name.startswith(_TABLE_PREFIX)
    )


def _read_index_tables(edition: Edition, predicate: Column) -> list[DataFrame]:
    if not has_index(edition):
        raise ValueError(f"{edition.folder.root} has no product index yet")
    return [
        edition.table(name, _SCHEMA).filter(predicate).drop("bucket")
        for name in _list_index_tables(edition)
    ]


def _merge_index_deltas(base: DataFrame, deltas: list[DataFrame]) -> DataFrame:
    """Apply the latest upsert or delete for each key in `deltas` to the base table."""
    if deltas:
        latest_df = last_per_key(
            reduce(DataFrame.union, deltas), _KEY_COLUMNS, ["since"]
        )
        base = base.join(latest_df, _KEY_COLUMNS, "left_anti").union(
            latest_df.filter("is_listed")
        )
    return base.drop("is_listed")


def _build_index(draft: Draft) -> None:
    num_buckets = draft.row_count // _ROWS_PER_BUCKET
    draft.state = draft.state.updated(
        {BUCKETS_KEY: min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)}
    )
    _overwrite_index(
        draft,
        extract_product_terms(draft.rows()).withColumn("since", lit(draft.number)),
    )


def _overwrite_index(draft: Draft, rows: DataFrame) -> None:
    for name in _list_index_tables(draft):
        draft.withdraw(name)
    _write(draft, rows.withColumn("is_listed", lit(True)))


def _write(draft: Draft, rows: DataFrame) -> None:
    sort_cols = ["bucket", "term", "cve_id"]
    bucketed_df = rows.withColumn(
        "bucket", _bucket(draft, col("term"))
    ).repartitionByRange(*sort_cols)
    draft.write_table(
        f"{_TABLE_PREFIX}{draft.number:08d}",
        bucketed_df.sortWithinPartitions(*sort_cols),
        "bucket",
    )


def _bucket(edition: Edition, term: Column) -> Column:
    return pmod(F.hash(term), lit(edition.state.values.get(BUCKETS_KEY, _MIN_BUCKETS)))
