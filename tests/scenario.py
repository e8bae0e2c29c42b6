"""Two days of synthetic upstream feed data for end-to-end job tests."""

from pyspark.sql import SparkSession

from recordlake.plans.options import Feeds, Options
from tests.support import (
    make_log_batch,
    catalog,
    make_fetch,
    make_df,
    make_record,
    record_file,
)

DAY_ONE = Options(run_utc="2026-09-01T07:00:00+00:00")
DAY_TWO = Options(run_utc="2026-09-02T07:00:00+00:00")
FIRST_CURSOR = "2026-09-01T06:00:00Z"
SECOND_CURSOR = "2026-09-02T06:00:00Z"


def make_titled_record(cve_id: str, title: str) -> dict:
    return make_record(cve_id, cna={"title": title})


FIRST_TREE = [
    *(
        record_file(make_titled_record(f"CVE-{n}", "first"))
        for n in ("2020-1", "2024-2", "2024-10", "2026-1")
    ),
    record_file(
        make_titled_record("CVE-2024-2", "later copy"),
        "cves/2025/moved/CVE-2024-2.json",
    ),
    record_file(
        make_record("CVE-2024-10", "REJECTED"), "cves/2025/moved/CVE-2024-10.json"
    ),
    record_file(make_record("CVE-2024-4", "RESERVED")),
    record_file(make_record("CVE-XXXX-1"), "cves/2024/0xxx/CVE-XXXX-1.json"),
    record_file('{"cveMetadata": {"cut of', "cves/2024/0xxx/CVE-2024-5.json"),
]
FIRST_LOG = [make_log_batch(1, FIRST_CURSOR, new=["CVE-2020-1"])]
FIRST_CATALOG = {"CVE-2020-1": "2026-01-05"}

CHANGED_LOG = [
    make_log_batch(
        0,
        SECOND_CURSOR,
        new=["CVE-2024-3"],
        updated=["CVE-2024-10", "CVE-2026-1", "CVE-2019-9"],
    ),
    *FIRST_LOG,
]
CHANGED_FETCHES = [
    make_fetch(1, make_titled_record("CVE-2024-3", "second")),
    make_fetch(2, make_titled_record("CVE-2024-10", "second")),
    make_fetch(3, make_record("CVE-2026-1", "REJECTED")),
    make_fetch(4, make_record("CVE-2019-9", "REJECTED")),
    make_fetch(5, make_titled_record("CVE-2020-1", "not announced since the cursor")),
]
TITLES_AFTER_DELTA = {
    "CVE-2020-1": "first",
    "CVE-2024-2": "later copy",
    "CVE-2024-3": "second",
    "CVE-2024-10": "second",
}


def make_feeds(
    spark: SparkSession, tree=None, log=FIRST_LOG, fetches=None, exploited=FIRST_CATALOG
):
    return Feeds(
        record_files=tree and make_df(spark, "record_files", tree),
        delta_log=make_df(spark, "delta_log", log),
        record_fetches=fetches and make_df(spark, "record_fetches", fetches),
        kev_catalog=make_df(spark, "kev_catalog", catalog(exploited)),
    )
