"""Tests that compare the product index with a full dataset scan and a rebuilt index."""

from dataclasses import replace

import pytest

from recordlake.plans import drills, maintenance, product_index
from recordlake.plans.product_index import (
    create_index,
    find,
    read_postings,
    extract_product_terms,
)
from recordlake.plans.refresh import refresh
from tests.scenario import DAY_ONE, DAY_TWO, FIRST_CURSOR, make_feeds
from tests.support import (
    make_log_batch,
    collect_by_id,
    make_fetch,
    make_df,
    make_record,
    record_file,
    collect_scan_metrics,
    stored_row,
)

CPE = "cpe:2.3:a:Acme:gate\\:way:{}:*"


def make_product_record(number: int, *products: str, versions=()) -> dict:
    cpes = [CPE.format(version) for version in versions]
    entries = [{"product": product, "cpes": cpes} for product in products]
    return make_record(f"CVE-2024-{number}", cna={"affected": entries})


def day(spark, day_of_month: int, *records: dict):
    ids = [record["cveMetadata"]["cveId"] for record in records]
    log = [
        make_log_batch(1, f"2026-09-0{day_of_month}T06:00:00Z", updated=ids),
        make_log_batch(2, FIRST_CURSOR),
    ]
    return make_feeds(
        spark,
        log=log,
        fetches=[make_fetch(*indexed_record) for indexed_record in enumerate(records)],
    )


def assert_index_up_to_date(edition) -> None:
    postings = read_postings(edition).drop("since").collect()
    assert sorted(postings) == sorted(extract_product_terms(edition.rows()).collect())


def index_paths(edition) -> list[str]:
    return [
        edition.output_path(name)
        for name in edition.manifest.outputs
        if "index" in name
    ]


def test_terms_are_lowercased_and_not_tokenized(spark):
    cpes = " | ".join(
        [CPE.format(1), CPE.format(2), "cpe:/a:old:style", "cpe:2.3:a:b:c", "…(+7)"]
    )
    rows = [
        stored_row("odd id", products="ÉLAN | élan |  | a, b", cpes=cpes),
        stored_row("blank"),
    ]
    assert sorted(
        extract_product_terms(make_df(spark, "shard_rows", rows)).collect()
    ) == [
        ("cpe", "acme:gate\\:way", "odd id"),
        ("name", "a, b", "odd id"),
        ("name", "élan", "odd id"),
    ]


def test_index_matches_full_rebuild_after_every_run(spark, folder, monkeypatch):
    monkeypatch.setattr(product_index, "MAX_TABLES", 2)
    records = [
        make_product_record(1, "Gate", "Other"),
        make_product_record(2, "Gate Lite", versions=[1]),
        make_product_record(3, "gate"),
    ]
    day_one_feeds = make_feeds(spark, tree=list(map(record_file, records)))
    with pytest.raises(ValueError, match="no product index"):
        find(refresh(folder, day_one_feeds, DAY_ONE).edition, "gate")
    matches_df = find(create_index(folder), "GATE", "acme:Gate\\:way")
    assert collect_by_id(matches_df, "by_name", "by_cpe") == {
        "CVE-2024-1": (True, False),
        "CVE-2024-2": (False, True),
        "CVE-2024-3": (True, False),
    }

    day_two_feeds = day(
        spark,
        2,
        make_product_record(1, "Other"),
        make_record("CVE-2024-3", "REJECTED"),
        make_product_record(4, "Gate"),
    )
    edition = drills.replay(folder, day_two_feeds, DAY_TWO).edition
    assert_index_up_to_date(edition)
    product_index.verify(edition, "Gate", "acme", "gate\\:way")
    _, delta_path = index_paths(edition)
    assert collect_by_id(spark.read.parquet(delta_path), "is_listed") == {
        "CVE-2024-1": False,
        "CVE-2024-3": False,
        "CVE-2024-4": True,
    }

    compacted = refresh(
        folder, day(spark, 3, make_product_record(3, "Gate")), DAY_TWO
    ).edition
    assert_index_up_to_date(compacted)
    assert len(index_paths(compacted)) == 1
    assert_index_up_to_date(
        refresh(folder, day_one_feeds, replace(DAY_TWO, mode="full")).edition
    )


def test_search_scans_one_bucket_and_hot_key_is_split_across_files(
    spark, folder, like_a_cluster
):
    rows = [
        stored_row(f"CVE-2024-{n}", products=f"Hot | Rare {n % 500}")
        for n in range(3000)
    ]
    maintenance.publish_rows(folder, make_df(spark, "shard_rows", rows))
    edition = create_index(folder)
    index_df = spark.read.parquet(*index_paths(edition))
    hot_key_counts = (
        index_df.filter("term = 'hot'").groupBy("_metadata.file_path").count().collect()
    )
    assert len(hot_key_counts) >= 3 and max(count for _, count in hot_key_counts) < 1500

    matches_df = find(edition, "rare 7")
    (scan,) = collect_scan_metrics(matches_df)
    assert matches_df.count() == 6 and scan["numPartitions"] == 1
    assert all("product_index" in path for path in matches_df.inputFiles())


def test_search_products_accepts_multiple_terms(spark, folder):
    rows = [
        stored_row("CVE-2024-1", products="Gate | Other", cpes=CPE.format(1)),
        stored_row("CVE-2024-2", products="gate | acme:gate\\:way"),
    ]
    draft = folder.current().draft()
    draft.replace_dataset(
        make_df(spark, "shard_rows", rows), len(rows), piece_rows=None
    )
    edition = create_index(draft.commit().folder)

    def search(*terms: tuple) -> list:
        terms_df = spark.createDataFrame(list(terms), "kind string, term string")
        return sorted(product_index.search_products(edition, terms_df).collect())

    name_terms = [("name", term) for term in ("GATE", "Gate", "unknown", None)]
    assert search(*name_terms, ("cpe", "Acme:gate\\:way"), (None, "other")) == [
        ("cpe", "acme:gate\\:way", "CVE-2024-1"),
        ("name", "gate", "CVE-2024-1"),
        ("name", "gate", "CVE-2024-2"),
    ]
    assert search() == []
