"""Generators for small input tables made up mostly of edge cases.

All data here, including the deliberately corrupted bodies, is synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from recordlake.columns import COLUMNS
from tests.support import MID, NEW, OLD

VALID_IDS = [
    f"CVE-{year}-{n}" for year in (1999, 2022, 2023, 2025, 2026) for n in range(2, 14)
]
EDGE_CASE_IDS = [
    "CVE-2024-007",
    "CVE-2024-7",
    "cve-2020-1",
    "CVE-2021-5b",
    "CVE-2021-6\n",
    "CVE-7",
]
EDGE_CASE_IDS += [
    "CVE-XXXX-1",
    "CVE2020",
    "#CVE-2020-1",
    'CVE-2020-"1,2"',
    "CVE-2020-" + "9" * 19,
]
IDS = VALID_IDS + EDGE_CASE_IDS
HOT_ID = VALID_IDS[0]

MALFORMED_VALUES = [
    None,
    7,
    1.5,
    True,
    "",
    "text",
    '{"vendor": "Quoted"}',
    [],
    [{"vendor": "Nested"}],
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    " two\n\tlines ",
    "a\xa0\x1f b",
    'say "hi", C:\\',
    "é😀" * 101,
]
TEXTS += ["x" * 200, "zero\N{ZERO WIDTH SPACE}width", "v1.0 is 5.0", 4.0, 12, 0.25]
NAMES = [
    None,
    "",
    "n/a",
    " N/A ",
    "Acme",
    "ACME",
    " Acme\n",
    "Big | Small",
    "Quorvath",
    3.0,
]
TIMESTAMPS = [
    None,
    "",
    "2024-08-06T10:00:00Z",
    " 2024-08-06T23:00:00-05:00",
    "2020-01-02",
    "T",
    "soon",
]
DAYS = [
    "",
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
    "2024-02-29",
    "2025-01-01",
    "2025-02-30",
]
DAYS += ["2024-12-31", "2024-1-5", "2024-01-01 ", "0000-01-01", "later"]
SCORES = [
    "",
    "0",
    "0.0",
    "3.9",
    "4",
    "6.95",
    "7.0",
    "9",
    "9.8",
    "10",
    "10.0",
    "98",
    "-1",
    "9.",
    "1e1",
]
VECTORS = [
    "",
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "CVSS:3.1/AV:P/AC:H/PR:H/UI:R/S:C/C:L/I:N/A:N/E:P",
    "CVSS:3.1/AV:N/AC:L/PR:L/UI:N/S:C/C:N/I:N/A:N",
    "CVSS:3.1/AV:X/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
    "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N",
    "AV:L/MAV:N/av:P/AV:N/AC:/C:a:b/VC:H/junk",
]
CPES = [
    f"cpe:2.3:a:{product}:{version}{suffix}"
    for product in (
        "acme:tool",
        "ACME:Tool",
        r"acme:a\:b",
        "brindlewick_systems:tessolane_gateway",
    )
    for version, suffix in (
        ("*", ":*:*"),
        ("1.0", ""),
        ("1.0RC", ":x"),
        ("1.0rc", ""),
        ("", ""),
    )
]
CPES += ["cpe:/a:acme:tool:1.0", "cpe:2.3:a:acme:tool", "CPE:2.3:a:acme:tool:1.0"]
CPES += [
    f"{prefix}:2.3:a:Brindlewick_Systems:TESSOLANE_GATEWAY:2"
    for prefix in ("cpe", "CPE")
]
START = datetime(2026, 9, 1, 22)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        "record_files": _random_record_files(random),
        "delta_log": [_batch(random, 3 * number) for number in range(40)],
        "record_fetches": _shuffle_with_duplicates(
            random, [_random_fetch(random, number) for number in range(260)]
        ),
        "kev_catalog": [_random_catalog_entry(random, number) for number in range(50)],
        "kev_snapshot": [
            _random_catalog_entry(random, 0) | {"cve_id": cve_id} for cve_id in IDS[::3]
        ],
        "shard_rows": [
            _random_stored_row(random, cve_id)
            for cve_id in random.sample(IDS, 55) + [""]
        ],
        "shard_files": [_random_shard_file(random, number) for number in range(40)],
        "change_rows": _shuffle_with_duplicates(random, _random_change_rows(random)),
        "run_log": _random_run_log(random),
        "run_states": _make_run_states(),
        "asset_software": _shuffle_with_duplicates(
            random, [_random_installation(random, n) for n in range(70)]
        ),
    }


def make_random_record(random: Random, cve_id: str | None) -> dict:
    """Generate a record with well-formed objects and lists but edge-case leaf values."""
    choice = random.choice

    def make_list(factory, max_size=3):
        return [factory() for _ in range(random.randint(0, max_size))]

    def make_metric():
        if random.random() < 0.4:
            ssvc_keys = [
                "Exploitation",
                " exploitation\n",
                "AUTOMATABLE",
                "Technical Impact",
                "other",
            ]
            options = make_list(
                lambda: {
                    key: choice(TEXTS[:6])
                    for key in random.sample(ssvc_keys, choice([1, 3]))
                }
            )
            return {
                "other": {
                    "type": choice(["ssvc", "ssvc", "kev"]),
                    "content": {"options": options},
                }
            }
        cvss_keys = random.sample(
            ["cvssV4_0", "cvssV3_1", "cvssV3_0", "cvssV2_0"], choice([1, 2])
        )
        return {
            key: {
                "baseScore": choice(
                    [None, 0, 0.0, 5.0, 8.9, 9.8, 10, 10.0, 11, "7.5", " high ", ""]
                ),
                "version": choice([None, "", " ", "3.1", 4.0]),
                "vectorString": choice([None, " AV:N\n", *VECTORS[:2]]),
            }
            for key in cvss_keys
        }

    def make_affected_product():
        cpes = make_list(lambda: choice([None, "", " padded ", 5, *CPES]))
        if random.random() < 0.05:
            cpes += [f"cpe:2.3:a:many:many:{n}" for n in range(random.randint(44, 56))]
        return {"vendor": choice(NAMES), "product": choice(NAMES), "cpes": cpes}

    def make_container():
        cwe_ids = [
            None,
            "CWE-79",
            " CWE-416\n",
            "CWE-4160",
            "cwe-20",
            "CWE-noinfo",
            "CWE-1 2",
        ]
        provider = choice([None, "CVE", "CISA-ADP", "CISA-ADP", "cisa-adp", "other"])
        return {
            "providerMetadata": {
                "shortName": provider,
                "dateUpdated": choice(TIMESTAMPS),
            },
            "title": choice(TEXTS),
            "descriptions": make_list(
                lambda: {
                    "lang": choice([None, "en", "EN-us", "eng", " en", "de"]),
                    "value": choice(TEXTS),
                }
            ),
            "metrics": make_list(make_metric),
            "problemTypes": make_list(
                lambda: {"descriptions": make_list(lambda: {"cweId": choice(cwe_ids)})}
            ),
            "affected": make_list(make_affected_product),
            "cpeApplicability": make_list(
                lambda: {
                    "nodes": make_list(
                        lambda: {
                            "cpeMatch": make_list(lambda: {"criteria": choice(CPES)})
                        }
                    )
                },
                max_size=1,
            ),
            "replacedBy": make_list(
                lambda: choice([None, "", "CVE-1-1", *VALID_IDS[:20]])
            ),
        }

    state = choice(
        ["PUBLISHED"] * 8 + ["REJECTED"] * 3 + ["RESERVED", "published", None]
    )
    return {
        "cveMetadata": {
            "cveId": cve_id,
            "state": state,
            "assignerShortName": choice(NAMES),
            "datePublished": choice(TIMESTAMPS),
            "dateUpdated": choice(TIMESTAMPS),
        },
        "containers": {"cna": make_container(), "adp": make_list(make_container)},
    }


def with_junk_elements(random: Random, value):
    """Return the document with a malformed element inserted into each list of objects."""
    if isinstance(value, dict):
        return {key: with_junk_elements(random, child) for key, child in value.items()}
    if not (isinstance(value, list) and value and isinstance(value[0], dict)):
        return value
    elements = [with_junk_elements(random, element) for element in value]
    elements.insert(random.randint(0, len(elements)), random.choice(MALFORMED_VALUES))
    return elements


def _corrupt_structure(random: Random, value):
    """Return the document with some objects and lists replaced by values of the wrong type."""
    if isinstance(value, dict | list) and random.random() < 0.08:
        return random.choice(
            [None, 7, "text", [value] if isinstance(value, dict) else {"a": 1}]
        )
    if isinstance(value, dict):
        return {key: _corrupt_structure(random, child) for key, child in value.items()}
    return (
        [_corrupt_structure(random, element) for element in value]
        if isinstance(value, list)
        else value
    )


def _random_body(random: Random, record: dict) -> str | None:
    corrupt = random.choice([None, None, with_junk_elements, _corrupt_structure])
    text = json.dumps(
        corrupt(random, record) if corrupt else record,
        ensure_ascii=random.random() < 0.5,
    )
    unreadable = [
        None,
        "",
        text[:-1],
        f"{text} x",
        text * 2,
        f"{text}]}}",
        f"[{text}]",
        "null",
    ]
    return random.choice(unreadable) if random.random() < 0.12 else f" {text}\n"


def _random_record_files(random: Random) -> list[dict]:
    files = {}
    for cve_id in IDS + random.choices([None, "", HOT_ID, HOT_ID, *IDS[15:]], k=50):
        record = make_random_record(random, cve_id)
        if cve_id in VALID_IDS[1:15]:
            record["cveMetadata"]["state"] = "REJECTED"
        year = cve_id[4:8] if cve_id in VALID_IDS else "2020"
        folders = [f"cves/{year}/x"] * 12 + [
            f"cves/{year}",
            "cves/02021/a/b",
            "cves/999",
            "cves/x",
        ]
        name = random.choice(
            [f"{cve_id}.json"] * 12 + ["CVE-.json", f"{cve_id}.json.bak"]
        )
        files[f"{random.choice(folders)}/{name}"] = _random_body(random, record)
    return [
        {"file_path": path, "body": body, "owner_org": random.choice([None, "acme"])}
        for path, body in files.items()
    ]


def _random_id(random: Random) -> str:
    return HOT_ID if random.random() < 1 / 3 else random.choice(IDS)


def _random_link(random: Random, cve_id: str) -> str:
    host = random.choice(["records"] * 9 + ["mirror"])
    return f"https://{host}.example/cves/{cve_id[4:8]}/x/{cve_id}.json"


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp within a microsecond of a half-hour boundary, on one of four days."""
    days = random.choice([0, 0, 0, 2])
    minutes = 30 * random.randint(0, 9)
    return START + timedelta(
        days, minutes=minutes, microseconds=random.choice([0, 0, 0, 1, -1])
    )


def _batch(random: Random, batch_no: int) -> dict:
    def make_item():
        cve_id = _random_id(random)
        complete = {"cve_id": cve_id, "record_link": _random_link(random, cve_id)}
        return random.choice(
            [complete] * 9 + [None, {"cve_id": cve_id}, complete | {"cve_id": ""}]
        )

    def make_items():
        return random.choice(
            [None, [], *([make_item() for _ in range(size)] for size in (1, 4, 9))]
        )

    time = _random_timestamp(random).isoformat()
    edge_case_times = [
        None,
        "",
        time,
        f"{time}+01:00",
        "2026-09-31T00:00:00Z",
        "2026-09-02T24:00:00Z",
    ]
    errors = [
        None,
        {"cve_id": _random_id(random), "message": "timed\nout"},
        {"message": "bad schema"},
    ]
    return {
        "batch_no": batch_no,
        "fetch_time": random.choice(
            [f"{time}Z"] * 14 + [f"{time}+00:00"] * 4 + edge_case_times
        ),
        "new_items": make_items(),
        "updated_items": make_items(),
        "error_items": random.choice([None, [], errors]),
    }


def _random_fetch(random: Random, fetch_id: int) -> dict:
    cve_id = _random_id(random)
    body_cve_id = random.choice([cve_id] * 15 + [None, HOT_ID])
    return {
        "fetch_id": fetch_id,
        "cve_id": cve_id,
        "record_link": _random_link(random, cve_id),
        "fetched_at": _random_timestamp(random),
        "http_status": random.choice([200] * 12 + [404, None]),
        "body": _random_body(random, make_random_record(random, body_cve_id)),
    }


def _random_catalog_entry(random: Random, entry_no: int) -> dict:
    return {
        "entry_no": entry_no,
        "cve_id": random.choice([None, "", "CVE-2000-1", HOT_ID, *IDS]),
        "date_added": random.choice(
            [None, "", "2025-03-04", "2025-03-04", " 2025-03-04T10:00"]
        ),
        "known_ransomware_campaign_use": random.choice([None, "", "Known"]),
        "catalog_version": "2026.09",
        "date_released": random.choice([None, "", "2026-09-30"]),
    }


def _random_stored_row(random: Random, cve_id: str) -> dict:
    choice = random.choice

    def make_delimited(values, max_size=3):
        return " | ".join(random.choices(["", *values], k=random.randint(0, max_size)))

    products = [
        "Tessolane Gateway",
        "TESSOLANE gateway",
        "Tessolane Gateway Lite",
        "Tool",
        "|",
    ]
    many_products = " | ".join(f"Tool {random.randint(0, 90)}" for _ in range(40))
    vendors = [
        "Acme",
        "ACME",
        "Quorvath",
        "Quorvath Labs",
        "Éclair",
        "éclair",
        f"Shop {cve_id}",
    ]
    return {
        "cve_id": cve_id,
        "assigner_short_name": choice(["", "acme", "Acme"]),
        "date_published": choice(DAYS + DAYS[1:6]),
        "date_updated": choice(DAYS),
        "title": choice(
            ["", " padded ", "a,b", 'say "hi"', "two\r\nlines", "C:\\", "\r", '"']
        ),
        "description_en": choice(
            ["", "plain", f"x{choice(IDS)}y", f"See {choice(IDS)}, {cve_id}."]
        ),
        "cvss_version": choice(["", "3.1"]),
        "cvss_base_score": choice(SCORES),
        "cvss_vector": choice(VECTORS),
        "cvss_source": choice(["", "cna", "cisa-adp", "CNA"]),
        "cwe_ids_all": make_delimited(
            ["CWE-416", "CWE-4160", "CWE-416", f"CWE-{random.randint(1, 20)}"], 5
        ),
        "cisa_kev": choice(["0", "1", "1", "1", "", "01", "yes"]),
        "kev_date_added": choice(DAYS + DAYS[1:6]),
        "ssvc_exploitation": choice(["", "none", "poc", "active", "active", "Active"]),
        "ssvc_automatable": choice(["", "yes"]),
        "ssvc_technical_impact": choice(["", "total"]),
        "vendors": make_delimited(vendors, 2),
        "products": choice(
            [make_delimited(products), make_delimited(products), many_products]
        ),
        "cpes": make_delimited(CPES, 4) + choice(["", "", " | …(+12)"]),
        "shard": choice([OLD, OLD, MID, MID, NEW, "", "_odd/näme 1%.x"]),
    }


def _random_shard_file(random: Random, number: int) -> dict:
    def format_row(cells):
        def format_cell(cell):
            must_quote = any(char in cell for char in ',"\r\n') or cells == [""]
            quoted = '"' + cell.replace('"', '""') + '"'
            return quoted if must_quote or random.random() < 0.2 else cell

        return ",".join(map(format_cell, cells)) + random.choice(
            ["\n", "\r\n", "\n\n", "\r\n\r\n"]
        )

    header = random.sample([*COLUMNS, "extra", "CVE_ID"], random.choice([1, 5, 19, 21]))
    cells = [
        "",
        "",
        "1",
        " 1 ",
        "9.8",
        "2024-02-29",
        "a,b",
        '"',
        '""',
        "x\r\ny",
        "\n\n",
        "\\",
        "😀",
    ]
    widths = [len(header)] * 4 + [1, len(header) + 2]
    rows = [
        random.choices(cells, k=random.choice(widths))
        for _ in range(random.randint(0, 9))
    ]
    text = "".join(map(format_row, [header, *rows]))
    return {
        "file_path": f"copies/{number}"
        + random.choice([".csv"] * 8 + [".CSV", ".csv.tmp"]),
        "csv_text": random.choice(
            [text] * 6 + [f"\n{text}", text.rstrip("\r\n"), None, ""]
        ),
    }


def _random_change_rows(random: Random) -> list[dict]:
    runs = [
        f"2026-{day}T07:00:00+00:00"
        for day in ("03-01", "03-02", "03-30", "03-31", "02-30")
    ]
    runs += ["2026-03-02T19:00:00+00:00", "2026-06-01", "n/a"]
    return [
        {
            "cve_id": cve_id,
            "change_type": random.choice(
                ["added", "added", "updated", "removed", "Added"]
            ),
            "date_updated": random.choice([None, "", "2026-03-01"]),
            "shard": NEW if run == runs[0] else random.choice([OLD, MID]),
            "run_utc": run,
        }
        for run in runs
        for cve_id in random.sample(IDS, random.randint(1, 12))
    ]


def _random_run_log(random: Random) -> list[dict]:
    lines = [
        "# Runs",
        "- 2026-02-27 · **delta** · +0 / ~0 / -0 · 999 total rows",
        "- 2026-02-28 · **delta** · +3 / ~1 / -1 · 1,001 total rows",
        "- 2026-03-01 · **full** · +1001 / ~0 / -0 · 1,001 total rows",
        "- 2026-03-01 · **full** · +1001 / ~0 / -0 · 1001 total rows",
        "- 2026-03-02 · **full** · +1002 / ~0 / -0 · 1,001 total rows",
        f"- 2026-03-02 · **delta** · +{random.randint(0, 9)} / ~1 / -0 · 1,003 total rows",
        "- 2026-03-30 · **delta** · +0 / ~60000 / -0 · 1,003 total rows (per-row log suppressed)",
        "- 2026-03-31 · **delta** · +1 / ~1 / -0 · 1,004 total ro",
        "- 2026-03-31 · **full** · +1 / ~0 / -0 · 1 total rows\n",
        "",
    ]
    return [
        {"line_no": 10 * number, "line_text": text} for number, text in enumerate(lines)
    ]


def _make_run_states() -> list[dict]:
    shards = {"shards": {"a": {"rows": 1}, "b": None}}
    cursors = ["", "2026-01-01", 7, None, "2026-09-02T00:30:00Z"]
    bodies = [None, "", "[]", '{"total_rows": 1', "{} x", "{}"]
    bodies += [
        json.dumps(state)
        for state in (
            {
                "schema_version": None,
                "total_rows": 1.0,
                "shards": [1],
                "zeta": 1,
                "Alpha": None,
            },
            {
                "schema_version": "1",
                "total_rows": 10**19,
                "last_run_utc": 5,
                "run_mode_last": "",
            },
            {
                "schema_version": 2,
                "total_rows": True,
                "kev_catalog_date": {},
                "shards": {},
            },
            *({"last_processed_fetchTime": cursor, **shards} for cursor in cursors),
        )
    ]
    return [{"state_no": number, "body": body} for number, body in enumerate(bodies)]


def _random_installation(random: Random, install_id: int) -> dict:
    return {
        "install_id": install_id,
        "asset_id": random.choice([None, 1, 1, 1, *range(2, 12)]),
        "vendor": random.choice([None, "acme", " ACME "]),
        "product": random.choice([None, "Quorvath"]),
        "product_version": random.choice([None, "*", "1.0"]),
        "cpe": random.choice([None, "", *CPES]),
    }


def _shuffle_with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with a fifth of them duplicated."""
    with_duplicates = rows + random.sample(rows, len(rows) // 5)
    return random.sample(with_duplicates, len(with_duplicates))
