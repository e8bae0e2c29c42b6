"""CPE 2.3 product identifiers: `cpe:2.3:kind:vendor:product:version:...`."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, struct, when

from recordlake.functions.expressions import ColumnOrName, as_column, built_once

ANY_VERSION = "*"
CPE_FIELDS = ("kind", "vendor", "product", "product_version")

# A field ends at the next colon that is not preceded by a backslash.
_FIELD_PATTERN = r"(?:[^:]++|(?<=\\):)*+"
_CPE_PATTERN = r"^cpe:2\.3" + f":({_FIELD_PATTERN})" * len(CPE_FIELDS)


@built_once
def parse_cpe(cpe: ColumnOrName) -> Column:
    """Parse a CPE into a struct of raw `CPE_FIELDS`, or null if it is not a CPE 2.3 name."""
    fields = [
        regexp_extract(cpe, _CPE_PATTERN, group).alias(name)
        for group, name in enumerate(CPE_FIELDS, start=1)
    ]
    return when(as_column(cpe).rlike(_CPE_PATTERN), struct(*fields))


def product_and_version(cpe: ColumnOrName) -> Column:
    """Extract the lowercase match keys as a struct of 'vendor:product' and version.

    Returns null if the input is not a CPE 2.3 name.
    """
    pattern = rf"^cpe:2\.3:{_FIELD_PATTERN}:({_FIELD_PATTERN}:{_FIELD_PATTERN}):({_FIELD_PATTERN})"
    product, version = (lower(regexp_extract(cpe, pattern, group)) for group in (1, 2))
    fields = struct(product.alias("product"), version.alias("version"))
    return when(as_column(cpe).rlike(pattern), fields)
