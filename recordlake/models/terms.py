"""Feature extraction: represent each row as a set of terms."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
)

from recordlake.functions.expressions import ColumnOrName
from recordlake.functions.packed import unpack
from recordlake.functions.scores import valid_score

# Added to every row so that even blank text has at least one feature.
_BASELINE_TERM = "<any>"


def words(text: ColumnOrName) -> Column:
    """Tokenize the full text into distinct lowercase words."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{2,}"), 0))


def text_terms() -> Column:
    """Return the words in a row's title and description, plus the baseline term."""
    return array_append(
        words(concat_ws(" ", "title", "description_en")), _BASELINE_TERM
    )


def profile_terms() -> Column:
    """Return categorical features, excluding fields that would leak the exploitation label."""

    def encode_value(name: str, value: Column) -> Column:
        return concat_ws("=", lit(name), value.cast("string"))

    def encode_array(name: str, values: Column) -> Column:
        return transform(values, lambda value: encode_value(name, value))

    categorical_cols = (
        "assigner_short_name",
        "cvss_source",
        "ssvc_automatable",
        "ssvc_technical_impact",
    )
    return concat(
        array(
            lit(_BASELINE_TERM),
            encode_value("score", floor(valid_score())),
            encode_value("has_cpe", col("cpes") != ""),
            *(encode_value(name, col(name)) for name in categorical_cols),
        ),
        encode_array("metric", split("cvss_vector", "/")),
        encode_array("weakness", unpack("cwe_ids_all")),
        encode_array("vendor", unpack(lower("vendors"))),
    )
