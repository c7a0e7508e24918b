"""Column expressions for parsing and validating item lines and point lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fairsketch.functions.vectors import MAX_UNROLLED_DIMENSION

# Spark's casts validate numeric syntax, but they also accept control characters as padding
# and, for doubles, "NaN", hex and type suffixes. These patterns reject such characters.
# Possessive quantifiers keep matching linear on very long lines.
_PADDING = r"[ \t]*+"
_INTEGER_CHARACTERS = r"[-+0123456789 \t]++"
_DECIMAL_CHARACTERS = r"[-+0123456789.eE \t]++"


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs from ``text``."""
    needs_trim = text.contains(" ") | text.contains("\t")
    return F.when(needs_trim, F.btrim(text, F.lit(" \t"))).otherwise(text)


def escape_leading_bom(line: Column) -> Column:
    """Prepend a space to a line that starts with a byte order mark (BOM).

    Readers drop a BOM at the start of a file. The space makes the line parse the same way
    regardless of its position in the file.
    """
    return F.when(line.startswith("\ufeff"), F.concat(F.lit(" "), line)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Return true if the line is null, empty, or contains only spaces and tabs."""
    return line.isNull() | line.rlike(rf"\A{_PADDING}\z")


def parse_item(line: Column) -> Column:
    """Parse a line of ASCII digits as a signed 64-bit integer, or return null if it is invalid."""
    # Fast path: most lines start with a sign or digit and end with a digit, so they skip the regex.
    is_unpadded = (
        (line >= "+") & (line < ":") & F.substring(line, -1, 1).between("0", "9")
    )
    return F.when(
        is_unpadded | line.rlike(rf"\A{_INTEGER_CHARACTERS}\z"), line.try_cast("bigint")
    )


def starts_with_numbers(line: Column, count: int) -> Column:
    """Check that the first ``count`` fields contain only characters allowed in a decimal number."""
    return line.rlike(rf"\A(?:{_DECIMAL_CHARACTERS},){{{count}}}+")


def parse_leading_doubles(fields: Column, count: int) -> Column:
    """Cast the first ``count`` elements of a string array to doubles."""
    if count > MAX_UNROLLED_DIMENSION:
        return F.slice(fields, 1, count).try_cast("array<double>")
    return F.array(*[fields[index].try_cast("double") for index in range(count)])
