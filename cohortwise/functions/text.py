"""String expressions for cleaning submitted text."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    length,
    lit,
    nullif,
    replace,
    substr,
    substring_index,
    when,
)

# Unicode whitespace plus the separators U+001C-U+001F. By default, Spark's trim only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(value: Column) -> Column:
    """Cast to string and strip surrounding whitespace. Blank becomes empty; null stays null."""
    return btrim(value.cast("string"), lit(WHITE_SPACE))


def strip_to_null(value: Column) -> Column:
    """Like `strip`, but return null for blank strings."""
    return nullif(strip(value), lit(""))


def before_first(text: Column, separator: str) -> Column:
    """Return the stripped text before the first separator, or all of it if there is none."""
    return strip(substring_index(text, separator, 1))


def after_first(text: Column, separator: str) -> Column:
    """Return the stripped text after the first separator, or an empty string if there is none."""
    start = length(substring_index(text, separator, 1)) + len(separator) + 1
    return strip(substr(text, start))


def csv_field(text: Column) -> Column:
    """Format a string as an RFC 4180 CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]|^$'), quoted).otherwise(text)


def is_in(column: str, values: Collection[str]) -> Column:
    """Like `isin`, but without Py4J calls for each value. Hex encoding avoids SQL escaping."""
    hex_literals = ", ".join(f"'{text.encode().hex().upper()}'" for text in values)
    return expr(f"hex(`{column}`) IN ({hex_literals})") if values else lit(False)
