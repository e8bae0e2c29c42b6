"""Tests for flattening record JSON into rows. The corrupted documents are synthetic."""

import json
from random import Random

import pytest

from recordlake.operators.flatten import (
    RECORD_COLUMNS,
    best_metric_per_publisher,
    flatten,
)
from recordlake.operators.records import get_readable_records, scan_tree
from tests.awkward import make_random_record, with_junk_elements
from tests.support import (
    make_container,
    make_df,
    make_record,
    record_file,
    make_score_metric,
    make_triage_metric,
)


def tree(spark, bodies):
    texts = (json.dumps(body) if isinstance(body, dict) else body for body in bodies)
    files = [
        record_file(text, f"cves/2024/CVE-{index:04d}.json")
        for index, text in enumerate(texts)
    ]
    return make_df(spark, "record_files", files)


def flatten_bodies(spark, *bodies, **options):
    flattened_df = flatten(
        get_readable_records(tree(spark, bodies)), ["file_path"], **options
    )
    return [
        row.asDict()
        for row in flattened_df.orderBy("file_path").drop("file_path").collect()
    ]


@pytest.fixture(params=["sound", "with junk"])
def cells(spark, request):
    """Flatten records and select columns. An invalid array element triggers the tolerant parser."""

    def flatten_and_select(columns: str, *bodies):
        texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
        if request.param == "with junk":
            texts = [
                t.replace('"adp": [', '"adp": [7, ').replace("7, ]", "7]")
                for t in texts
            ]
        return [
            tuple(row[name] for name in columns.split())
            for row in flatten_bodies(spark, *texts)
        ]

    return flatten_and_select


def test_empty_object_flattens_to_empty_strings(spark):
    assert flatten_bodies(spark, "{}") == [dict.fromkeys(RECORD_COLUMNS, "")]


def test_record_must_be_a_single_valid_json_object(spark):
    valid = json.dumps(make_record())
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        json.dumps(valid),
        valid[:-1],
        valid * 2,
    ]
    invalid += [
        f"{valid} x",
        f"{valid},{{}}",
        f"{valid}]}}",
        f'{valid},{{"_seal":0}}]}}',
    ]
    invalid += [
        valid.replace('"', "'"),
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\n"}',
        '{"a": 01}',
    ]
    invalid += ["{0.0005: 1}", '{"a": 01e5}', '{"a": 00.0005}', '{"a": 1.2.0005}']
    invalid += [f'{{}}],"list":[{{}},{valid}']
    scanned_df = scan_tree(tree(spark, [f"\n {valid}\r\n", *invalid])).orderBy(
        "file_path"
    )
    statuses = [row.status for row in scanned_df.select("status").collect()]
    assert statuses == ["published"] + ["unreadable"] * len(invalid)


def test_record_files_must_be_under_a_year_folder(spark):
    expected_years = {
        "cves/2024/CVE-1.json": 2024,
        "cves/007/a/b/CVE-.json": 7,
        "cves/drafts/CVE-1.json": None,
        "attic/cves/2024/CVE-1.json": None,
        "cves/2024/cve-1.json": None,
        "cves/2024/CVE-1.json.bak": None,
        "cves/2024/CVE-1/notes.json": None,
    }
    files_df = make_df(
        spark, "record_files", [record_file("{}", path) for path in expected_years]
    )
    assert (
        dict(scan_tree(files_df).select("file_path", "folder_year").collect())
        == expected_years
    )


def test_invalid_array_elements_do_not_affect_output(spark):
    rng = Random(2)
    records = [make_random_record(rng, f"CVE-2024-{number}") for number in range(300)]
    corrupted_records = [with_junk_elements(rng, record) for record in records]
    assert flatten_bodies(spark, *corrupted_records) == flatten_bodies(spark, *records)


def test_cvss_precedence_is_source_then_version_then_position(cells):
    cisa_adp = make_container(
        "CISA-ADP", metrics=[make_score_metric("cvssV4_0", 9.9, vectorString=" V\n4")]
    )
    ascending_metrics = [
        make_score_metric("cvssV3_1", 1),
        *(make_score_metric("cvssV4_0", n) for n in (None, 2, 3)),
    ]
    assert cells(
        "cvss_version cvss_base_score cvss_vector cvss_source",
        make_record(
            cna={"metrics": [make_score_metric("cvssV2_0", 0)]}, adp=[cisa_adp]
        ),
        make_record(cna={"metrics": ascending_metrics}),
        make_record(cna={"metrics": [make_score_metric("cvssV3_1", 5, version="3.0")]}),
        make_record(
            cna={"metrics": [make_score_metric("cvssV3_1", None)]}, adp=[cisa_adp]
        ),
        make_record(adp=[make_container("CISA-ADP"), cisa_adp]),
        make_record(adp=[cisa_adp | make_container("other")]),
    ) == [
        ("2.0", "0", "", "cna"),
        ("4.0", "2", "", "cna"),
        ("3.0", "5", "", "cna"),
        ("4.0", "9.9", "V 4", "cisa-adp"),
        ("", "", "", ""),
        ("", "", "", ""),
    ]


def test_scores_preserve_integer_decimal_or_string_format(cells):
    cases = {
        "10": "10",
        "10.0": "10.0",
        "9.80": "9.8",
        "1e1": "10.0",
        "0.0": "0.0",
        "-2.50": "-2.5",
    }
    cases |= {
        "0.0001": "0.0001",
        "1E7": "10000000.0",
        '"9.80"': "9.80",
        "9" * 20: "9" * 20,
    }
    template = json.dumps(
        make_record(cna={"metrics": [make_score_metric("cvssV3_1", "?")], "title": 4.0})
    )
    actual = cells(
        "cvss_base_score title", *(template.replace('"?"', text) for text in cases)
    )
    assert actual == [(text, "4.0") for text in cases.values()]


def test_numbers_in_string_fields_preserve_their_text(cells):
    literals = [
        "12345678.5",
        "0.0005",
        "-0.00012",
        "100000000.0",
        "1e-05",
        "0.001",
        "7",
        "0.0",
    ]
    cna = {"title": "?", "affected": [{"vendor": ':0.00050, "1e5]', "product": "?"}]}
    template = json.dumps(
        make_record(cna=cna | {"metrics": [make_score_metric("cvssV3_1", "??")]})
    )
    bodies = (
        template.replace('"??"', "5e-4").replace('"?"', text) for text in literals
    )
    actual = cells("title products vendors cvss_base_score", *bodies)
    assert actual == [(text, text, ':0.00050, "1e5]', "0.0005") for text in literals]


def test_parses_very_long_strings(cells):
    description = {"lang": "en", "value": 'a "b"' + "c" * 20_000_100}
    cna = {
        "descriptions": [description],
        "metrics": [make_score_metric("cvssV3_1", 5.0)],
    }
    ((text, score),) = cells("description_en cvss_base_score", make_record(cna=cna))
    assert (len(text), text[:6], score) == (20_000_105, 'a "b"c', "5.0")


def test_date_updated_ignores_migration_timestamp(cells):
    timestamps = {
        "datePublished": "2015-01-01T09:00:00Z",
        "dateUpdated": "2024-08-06T01:00:00Z",
    }
    migration = make_container("CVE", "2024-08-06T01:00:00Z")
    assert cells(
        "date_updated",
        make_record(
            cna=make_container("a", "2020-01-01T"),
            adp=[migration, make_container(None, "2023-11-20")],
            **timestamps,
        ),
        make_record(
            cna=make_container("a", "2015-01-01T23:00:00Z"),
            adp=[migration],
            **timestamps,
        ),
        make_record(cna=make_container("CVE", "2014-05-05T"), **timestamps),
        make_record(adp=[migration], **timestamps),
    ) == [("2023-11-20",), ("",), ("2014-05-05",), ("2024-08-06",)]


def test_duplicate_ssvc_decisions_use_the_last_value(cells):
    def make_enriched_record(*metrics):
        return make_record(
            adp=[
                make_container("CVE"),
                make_container("CISA-ADP", metrics=list(metrics)),
            ]
        )

    complete_metric = make_triage_metric(
        {"Exploitation": "poc"}, {" automatable": " Yes", "Technical Impact": "total"}
    )
    assert cells(
        "ssvc_exploitation ssvc_automatable ssvc_technical_impact",
        make_enriched_record(
            {"other": {"type": "kev"}},
            complete_metric,
            make_triage_metric({"Exploitation": "none"}),
        ),
        make_enriched_record(
            make_triage_metric({"exploitation": "first", "Exploitation": "second"})
        ),
        make_enriched_record(
            make_triage_metric({"Exploitation": "active"}, {"EXPLOITATION": None})
        ),
        make_enriched_record(make_triage_metric(), complete_metric),
        make_record(cna={"metrics": [complete_metric]}),
    ) == [("poc", "Yes", "total"), ("second", "", ""), *[("", "", "")] * 3]


def test_text_vendor_and_product_columns_come_only_from_cna(cells):
    descriptions = {
        "en": " One.\n",
        "de": "Eins.",
        "EN-us": "Two  words.",
        "eng": "",
        " en": "No.",
    }
    container = {
        "title": "A\ttitle ",
        "descriptions": [
            {"lang": lang, "value": value} for lang, value in descriptions.items()
        ],
        "affected": [
            {"vendor": " Acme", "product": "N/A"},
            {"vendor": "n/a", "product": "Tool"},
            {"vendor": "ACME"},
            {"vendor": "Acme\n", "product": "Big | Small"},
        ],
    }
    actual = cells(
        "title description_en vendors products",
        make_record(cna=container),
        make_record(adp=[container]),
    )
    assert actual == [
        ("A title", "One. Two words.", "Acme | ACME", "Tool | Big | Small"),
        ("", "", "", ""),
    ]


def test_cwes_and_cpes_are_merged_from_all_containers_in_order(cells):
    def make_container_fields(cwe_ids, cpes, criteria):
        return {
            "cpeApplicability": [
                {
                    "nodes": [
                        {
                            "cpeMatch": [
                                {"criteria": criterion} for criterion in criteria
                            ]
                        }
                    ]
                }
            ],
            "affected": [{"cpes": cpes}],
            "problemTypes": [
                {"descriptions": [{"cweId": cwe_id} for cwe_id in cwe_ids]}
            ],
        }

    cna = make_container_fields(
        ["CWE-89", " CWE-79\n", "CWE-noinfo", None], ["b", " a"], ["c", "b"]
    )
    adp = make_container_fields(["cwe-1", "CWE-200", "CWE-89"], ["A", None], ["a", "d"])
    assert cells("cwe_ids_all cpes", make_record(cna=cna, adp=[adp])) == [
        ("CWE-89 | CWE-79 | CWE-200", "b | a | c | A | d")
    ]


def test_only_the_cpe_list_is_capped(spark):
    def make_record_with_products(count):
        return make_record(
            cna={
                "affected": [
                    {"product": f"p{n}", "cpes": [f"c{n}"]} for n in range(count)
                ]
            }
        )

    at_cap, over_cap = flatten_bodies(
        spark, make_record_with_products(50), make_record_with_products(55)
    )
    assert at_cap["cpes"].endswith("c48 | c49")
    assert over_cap["cpes"] == at_cap["cpes"] + " | …(+5)"
    assert over_cap["products"].count(" | ") == 54


def test_descriptions_are_truncated_only_when_a_limit_is_set(spark):
    text = 'A "quoted" v1.0 word. ' * 50_000 + "End."
    record = make_record(cna={"descriptions": ["junk", {"lang": "en", "value": text}]})
    assert flatten_bodies(spark, record)[0]["description_en"] == text
    assert (
        flatten_bodies(spark, record, max_description_chars=4)[0]["description_en"]
        == 'A "q…'
    )


def test_container_numbering_skips_invalid_elements(spark):
    scored = make_container(
        "b",
        metrics=[
            make_score_metric("cvssV2_0", 1),
            make_score_metric("cvssV3_0", "7.5"),
        ],
    )
    record = make_record(
        cna="junk",
        adp=[make_container("a"), "junk", scored, {"metrics": scored["metrics"][:1]}],
    )
    metrics_df = best_metric_per_publisher(
        get_readable_records(tree(spark, [record]))
    ).drop("file_path")
    assert sorted(metrics_df.collect()) == [
        (2, "b", "cvssV3_0", None, "", 2),
        (3, "", "cvssV2_0", 1.0, "", 1),
    ]
