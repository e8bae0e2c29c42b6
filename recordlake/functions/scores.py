"""Column expressions for the flat dataset's CVSS scores, vectors and known-exploited flag."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    least,
    lit,
    regexp_extract_all,
    substring,
    try_element_at,
    when,
)

from recordlake.functions.expressions import (
    ColumnOrName,
    as_column,
    built_once,
    collection_literal,
    first_true_key,
)
from recordlake.functions.text import full_match

MAX_SCORE = 10.0
CRITICAL_SCORE = 9.0

# The base metrics of the CVSS v3.1 specification, in vector order, and the weight of each value.
# Scope has no weight of its own: it scales the final sum.
_IMPACT_WEIGHTS = {"H": 0.56, "L": 0.22, "N": 0.0}
_V31_WEIGHTS = {
    "AV": {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2},
    "AC": {"L": 0.77, "H": 0.44},
    "PR": {"N": 0.85, "L": 0.62, "H": 0.27},
    "UI": {"N": 0.85, "R": 0.62},
    "S": {"U": 1.0, "C": 1.08},
    "C": _IMPACT_WEIGHTS,
    "I": _IMPACT_WEIGHTS,
    "A": _IMPACT_WEIGHTS,
}
_V31_PRIVILEGES_IF_SCOPE_CHANGES = {"N": 0.85, "L": 0.68, "H": 0.5}

_V31_LAYOUT = "CVSS:3.1" + "".join(f"/{name}:?" for name in _V31_WEIGHTS)
_V31_PATTERN = r"^CVSS:3\.1" + "".join(
    f"/{name}:[{''.join(values)}]" for name, values in _V31_WEIGHTS.items()
)


def is_exploited(flag: ColumnOrName = "cisa_kev") -> Column:
    return as_column(flag) == "1"


def score(text: ColumnOrName = "cvss_base_score") -> Column:
    """Parse a score as a double if it is digits with an optional fractional part, else null."""
    return when(
        full_match(text, r"[0-9]+(?:\.[0-9]+)?"), as_column(text).try_cast("double")
    )


@built_once
def valid_score(text: ColumnOrName = "cvss_base_score") -> Column:
    """Return the parsed score if it is between 0 and 10 inclusive, else null."""
    base_score = score(text)
    return when(base_score <= MAX_SCORE, base_score)


def severity(base_score: Column) -> Column:
    """Map a valid score to its severity rating. Both 0 and null map to 'Unrated'."""
    levels = {
        "Critical": base_score >= CRITICAL_SCORE,
        "High": base_score >= 7,
        "Medium": base_score >= 4,
        "Low": base_score > 0,
    }
    return first_true_key(levels, otherwise="Unrated")


def extract_vector_metric(vector: ColumnOrName, name: str) -> Column:
    """Extract a metric's value from a vector: the last one if repeated, or null if absent."""
    values = regexp_extract_all(vector, lit(f"(?:^|/){name}:([^/]*)"), 1)
    return try_element_at(values, lit(-1))


def is_v31_vector(vector: ColumnOrName) -> Column:
    """Check whether the vector starts with all CVSS v3.1 base metrics in their standard order."""
    return as_column(vector).rlike(_V31_PATTERN)


def v31_base_score(vector: ColumnOrName) -> Column:
    """Compute the CVSS v3.1 base score. The vector must satisfy `is_v31_vector`."""

    def get_metric(name: str) -> Column:
        return substring(vector, _V31_LAYOUT.index(f"/{name}:") + len(f"/{name}:?"), 1)

    def get_weight(name: str, weights: Mapping[str, float] | None = None) -> Column:
        return collection_literal(weights or _V31_WEIGHTS[name], "map<string, double>")[
            get_metric(name)
        ]

    scope_changed = get_metric("S") == "C"
    impact_subscore = 1 - (1 - get_weight("C")) * (1 - get_weight("I")) * (
        1 - get_weight("A")
    )
    changed_scope_impact = 7.52 * (impact_subscore - 0.029) - 3.25 * F.pow(
        impact_subscore - 0.02, 15
    )
    impact = when(scope_changed, changed_scope_impact).otherwise(6.42 * impact_subscore)
    changed_scope_privileges = get_weight("PR", _V31_PRIVILEGES_IF_SCOPE_CHANGES)
    privileges = when(scope_changed, changed_scope_privileges).otherwise(
        get_weight("PR")
    )
    exploitability = (
        8.22 * get_weight("AV") * get_weight("AC") * privileges * get_weight("UI")
    )
    raw_score = least((impact + exploitability) * get_weight("S"), lit(MAX_SCORE))
    # Round to five decimal places first so floating-point error cannot round 4.0 up to 4.1.
    tenths = ceil(F.round(raw_score * 100_000) / 10_000)
    return when(impact > 0, tenths / 10).otherwise(0.0)
