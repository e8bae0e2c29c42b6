"""Pure-Python reference implementation of CVE version matching, evaluated per record."""

import json
import math
import re

_MAX_VERSION_COMPONENTS = 12


def published(files: list[dict]) -> dict[str, dict]:
    """Return containers by CVE ID for the records a rebuild keeps, using the last file per path."""
    containers_by_id = {}
    for path, body in sorted(
        {file["file_path"]: file["body"] for file in files}.items()
    ):
        try:
            record = json.loads(body or "")
        except ValueError:
            continue
        metadata = _part(record, "cveMetadata", dict)
        if (
            re.fullmatch(r"cves/[0-9]{1,9}/(.*/)?CVE-[^/]*\.json", path)
            and metadata.get("state") == "PUBLISHED"
            and re.match(r"[^-]*-[0-9]{1,9}(-|\Z)", str(metadata.get("cveId")))
        ):
            containers_by_id[metadata["cveId"]] = _part(record, "containers", dict)
    return containers_by_id


def verdict(
    containers: dict, vendor_product: tuple[str, str], cpe: str, version: str
) -> str | None:
    """Return the verdict for a version, or None if the record does not reference the product."""
    nodes = [_part(containers, "cna", dict), *_get_child_objects(containers, "adp")]
    entries = [
        entry
        for node in nodes
        for entry in _get_child_objects(node, "affected")
        if (_text(entry, "vendor").lower(), _text(entry, "product").lower())
        == vendor_product
        or _parse_cpe_product(cpe)
        in map(_parse_cpe_product, _part(entry, "cpes", list))
    ]
    for key in ("cpeApplicability", "nodes", "cpeMatch"):
        nodes = [child for node in nodes for child in _get_child_objects(node, key)]
    if not entries and all(
        _parse_cpe_product(node.get("criteria")) != _parse_cpe_product(cpe)
        for node in nodes
    ):
        return None
    statuses = {
        _get_version_status(entry, _version_sort_key(version))
        for entry in entries
        if _version_sort_key(version)
    } - {None}
    return (
        "confirmed"
        if "affected" in statuses
        else "cleared" if statuses == {"unaffected"} else "undecided"
    )


def _get_version_status(entry: dict, version: tuple) -> str | None:
    all_ranges = _get_child_objects(entry, "versions")
    non_git_ranges = [
        version_range
        for version_range in all_ranges
        if _text(version_range, "versionType") != "git"
    ]
    if all_ranges and not non_git_ranges:
        return None
    for version_range in non_git_ranges:
        start, end_exclusive, end_inclusive = (
            _text(version_range, key)
            for key in ("version", "lessThan", "lessThanOrEqual")
        )
        low = _version_sort_key(start)
        high = _version_sort_key(
            end_exclusive or end_inclusive or start,
            wildcard=bool(end_exclusive or end_inclusive),
        )
        if not (end_exclusive or end_inclusive) and start.endswith(" and earlier"):
            low = (-1,)
            high = _version_sort_key(start.removesuffix(" and earlier"))
        changes = [
            (_version_sort_key(_text(change, "at")), i, change)
            for i, change in enumerate(_get_child_objects(version_range, "changes"))
        ]
        if not (
            low and high and all(change_version for change_version, _, _ in changes)
        ):
            return "unknown"
        if low <= version and (version < high if end_exclusive else version <= high):
            applicable_changes = sorted(
                change for change in changes if change[0] <= version
            )
            return _text(
                applicable_changes[-1][2] if applicable_changes else version_range,
                "status",
            )
    return _text(entry, "defaultStatus")


def _version_sort_key(version: str, wildcard: bool = False) -> tuple | None:
    number_pattern = "[0-9]{1,18}"
    patterns = [
        rf"{number_pattern}(\.{number_pattern})*(-[A-Za-z0-9]+)?",
        rf"({number_pattern}\.)*\*",
    ][: 1 + wildcard]
    if not re.fullmatch("|".join(patterns), version):
        return None
    release, _, prerelease = version.partition("-")
    components = [math.inf if part == "*" else int(part) for part in release.split(".")]
    return (
        *components,
        *[0] * (_MAX_VERSION_COMPONENTS - len(components)),
        not prerelease,
        prerelease,
    )


def _parse_cpe_product(cpe: object) -> list[str] | None:
    fields = re.split(r"(?<!\\):", " ".join(str(cpe).split()))
    return (
        [field.lower() for field in fields[3:5]]
        if fields[:2] == ["cpe", "2.3"] and fields[5:]
        else None
    )


def _part(parent: object, key: str, expected_type: type):
    value = parent.get(key) if isinstance(parent, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def _get_child_objects(parent: dict, key: str) -> list[dict]:
    return [child for child in _part(parent, key, list) if isinstance(child, dict)]


def _text(parent: dict, key: str) -> str:
    return "" if parent.get(key) is None else " ".join(str(parent[key]).split())
