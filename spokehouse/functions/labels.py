"""Locale-independent label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokehouse.functions import to_column, reused

MAIN_RIDER_TYPES = ("casual", "member")

# Every character with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITESPACE_CHARS = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def lower_unicode(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale, and a Turkish one maps I to a dotless i."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast(
        StringType()
    )


@reused
def rider_type(label: Column | str = "member_casual") -> Column:
    """Lowercase the rider label and trim surrounding whitespace.

    Common spellings take a fast path, so almost all rows skip the much slower Unicode handling.
    """
    label = to_column(label)
    return (
        F.when(label.isin("member", "Member"), "member")
        .when(label.isin("casual", "Casual"), "casual")
        .otherwise(F.btrim(lower_unicode(label), F.lit(WHITESPACE_CHARS)))
    )
