"""Edge case tests for the column functions."""

import sys
from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql.functions import split, unix_micros

from recordlake.functions.bands import Bands
from recordlake.functions.cpe import parse_cpe, product_and_version
from recordlake.functions.dates import day_text, utc_date, valid_date, valid_time
from recordlake.functions.ids import (
    id_year,
    is_well_formed,
    extract_cve_ids,
    natural_key,
)
from recordlake.functions.packed import is_truncated, pack_capped, unpack
from recordlake.functions.scores import (
    score,
    severity,
    v31_base_score,
    valid_score,
    extract_vector_metric,
)
from recordlake.functions.text import cleaned, truncate_text, parse_bigint
from recordlake.functions.versions import bound_key, version_key
from tests.support import MID, NEW, OLD, evaluate, settings


def assert_maps(spark, expression, expected: dict):
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def test_cleaning_matches_python_unicode_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    text = "".join(f"{character}a" for character in characters)
    assert evaluate(spark, cleaned("text"), [text]) == [" ".join(text.split())]


def test_cleaning_collapses_mixed_whitespace(spark):
    rng = Random(1)
    alphabet = "  a\t\n\xa0\x1c\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}é😀\x00"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(3000)]
    assert evaluate(spark, cleaned("text"), texts) == [
        " ".join(text.split()) for text in texts
    ]
    assert evaluate(spark, cleaned("text"), [None]) == [""]


def test_truncate_text_counts_code_points_and_does_not_trim(spark):
    assert_maps(
        spark, truncate_text("text", 3), {"😀😀😀": "😀😀😀", "ab cd": "ab …", "": ""}
    )
    assert_maps(spark, truncate_text("text", 0), {"ab cd": "ab cd"})


def test_parse_bigint_accepts_only_unsigned_integers_in_range(spark):
    expected = {
        "01": 1,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        " 1": None,
        "-1": None,
        "": None,
    }
    assert_maps(spark, parse_bigint("text"), expected)


def test_day_text_does_not_validate_or_convert_timezone(spark):
    expected = {
        " 2024-01-31T23:00:00-05:00": "2024-01-31",
        "soon": "soon",
        "T1": "",
        None: "",
    }
    assert_maps(spark, day_text("text"), expected)


def test_valid_date_returns_null_for_invalid_input(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05T00",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
        "",
    ]
    assert_maps(
        spark,
        valid_date("text"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_timestamp_parsing_is_independent_of_session_timezone(spark):
    midnight_micros = int(datetime(2026, 9, 2, tzinfo=timezone.utc).timestamp()) * 10**6
    invalid = [
        "2026-09-02T00:00:00",
        "2026-09-02T00:00:00+01:00",
        "2026-09-01T23:59:60Z",
    ]
    valid = {
        "2026-09-02T00:00:00Z": midnight_micros,
        "2026-09-01T23:59:59.999999+00:00": midnight_micros - 1,
    }
    dates = {
        "2026-09-02T00:00:00Z": date(2026, 9, 2),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_maps(
            spark, unix_micros(valid_time("text")), valid | dict.fromkeys(invalid)
        )
        assert_maps(spark, utc_date(valid_time("text")), dates)


def test_cve_id_parsing_validation_and_extraction(spark):
    years = {
        "CVE-2024-1": 2024,
        "x-7": 7,
        "cve-020-a-b": 20,
        "CVE-XXXX-1": None,
        "CVE2020": None,
    }
    assert_maps(spark, id_year("text"), years | {"CVE-1234567890-1": None})
    validity = {
        "CVE-2024-1": True,
        "CVE-2024-1\n": False,
        "CVE-24-1": False,
        "CVE-2024-١": False,
    }
    assert_maps(spark, is_well_formed("text"), validity)
    mentions = {
        "xCVE-2020-12y cve-2020-3 CVE-2020-12 CVE-2021-4": ["CVE-2020-12", "CVE-2021-4"]
    }
    assert_maps(spark, extract_cve_ids("text"), mentions)


def test_ids_sort_in_natural_order(spark):
    ids = [
        "CVE-999-5",
        "CVE-2024-02",
        "CVE-2024-2",
        "CVE-2024-10",
        "",
        "CVE-1-x",
        "CVE-2024",
    ]
    keys = evaluate(spark, natural_key("text"), ids)
    assert sorted(keys) == keys


def test_bands_map_ids_to_shard_names(spark):
    expected = {
        "CVE-1999-1": OLD,
        "CVE-2022-1": OLD,
        "CVE-2023-1": MID,
        "CVE-2025-1": MID,
    }
    assert_maps(
        spark, Bands().of_id("text"), expected | {"CVE-2099-1": NEW, "CVE-X-1": None}
    )
    assert Bands((2020,)).names == ["cve_2020_and_before", "cve_2021_to_now"]


@pytest.mark.parametrize(
    ("entries", "uppers"),
    [
        ([2024, "x", 2017, " 2021", 2024, None, 2019.5, True], (2017, 2021, 2024)),
        (["x"], (2022, 2025)),
        ([], (2022, 2025)),
        ("2020", (2022, 2025)),
    ],
)
def test_band_bounds_are_normalized(entries, uppers):
    assert Bands.tidy(entries).uppers == uppers


def test_unsorted_band_bounds_are_rejected():
    with pytest.raises(ValueError, match="ascending"):
        Bands((2025, 2022))


def test_pack_capped_adds_truncation_marker_only_above_cap(spark):
    packed = pack_capped(split("text", ","), cap=2)
    assert_maps(spark, packed, {"a,b": "a | b", "a,b,c,d,e": "a | b | …(+3)", None: ""})


def test_unpacking_and_truncation_detection(spark):
    expected = {
        "": [],
        "b | a |  | b | …(+4)": ["b", "a"],
        "a|b | …(+x)": ["a|b", "…(+x)"],
    }
    assert_maps(spark, unpack("text"), expected)
    assert_maps(
        spark, is_truncated("text"), {"a | …(+4)": True, "…(+4) | a": False, "": False}
    )


def test_score_parsing_and_severity_ratings(spark):
    invalid = dict.fromkeys(["", "9.", ".5", "-1", "1e1", " 9", "9,8", "NaN"])
    assert_maps(spark, score("text"), {"10": 10.0, "09.80": 9.8, "98": 98.0} | invalid)
    ratings = {"0": "Unrated", "0.1": "Low", "3.95": "Low", "4": "Medium", "7": "High"}
    ratings |= {"9": "Critical", "10.0": "Critical", "10.1": "Unrated", "": "Unrated"}
    assert_maps(spark, severity(valid_score("text")), ratings)


def test_extract_vector_metric_matches_exact_name(spark):
    expected = {
        "AV:N/MAV:L/av:P": "N",
        "AV:N/AV:L": "L",
        "AV:/X": "",
        "AV:a:b": "a:b",
        "AV": None,
    }
    assert_maps(spark, extract_vector_metric("text", "AV"), expected)


def test_base_scores_of_well_known_vectors(spark):
    expected = {
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": 9.8,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H": 10.0,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N": 6.1,
        "CVSS:3.1/AV:N/AC:L/PR:L/UI:R/S:C/C:L/I:L/A:N": 5.4,
        "CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H/E:P": 7.8,
        "CVSS:3.1/AV:P/AC:H/PR:H/UI:R/S:U/C:L/I:N/A:N": 1.6,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:N/I:N/A:N": 0.0,
    }
    assert_maps(spark, v31_base_score("text"), expected)


def test_cpe_fields_keep_escaped_colons(spark):
    cpe = r"cpe:2.3:a:Acme:A\:\:B:1.0RC:*"
    invalid = dict.fromkeys([r"cpe:2.3:a:acme:tool\:1", "cpe:/a:acme:tool:1:2", None])
    assert_maps(
        spark, parse_cpe("text"), {cpe: ("a", "Acme", r"A\:\:B", "1.0RC")} | invalid
    )
    assert_maps(
        spark, product_and_version("text"), {cpe: (r"acme:a\:\:b", "1.0rc")} | invalid
    )


def test_version_keys_sort_in_version_order(spark):
    versions = [
        "0",
        "0.9",
        "1-rc1",
        "1",
        "1.0.1",
        "1.9",
        "1.10-RC2",
        "1.10-rc10",
        "1.10-rc2",
        "10",
    ]
    keys = evaluate(spark, version_key("text"), versions)
    assert sorted(set(keys)) == keys
    assert (
        len(set(evaluate(spark, version_key("text"), ["1.10", "1.10.0", " 01.10.00"])))
        == 1
    )
    invalid = ["*", "1.*", "", None, "9fa3c", "1 or 2", "v1", "1-", "1-a.b", "1" * 19]
    assert set(evaluate(spark, version_key("text"), invalid)) == {None}


def test_wildcard_bound_sorts_after_versions_with_same_prefix(spark):
    bounds = [
        "6",
        "6.0.9",
        "6.0.*",
        "6.1-rc1",
        "6.1",
        "6.1." + "9" * 18,
        "6.1.*",
        "6.2",
        "6.*",
        "*",
    ]
    keys = evaluate(spark, bound_key("text"), bounds)
    assert sorted(set(keys)) == keys
    assert set(evaluate(spark, bound_key("text"), ["6.*.1", "6.*-rc1", "6*"])) == {None}
