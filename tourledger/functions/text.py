"""String trimming, splitting, regex extraction and ASCII folding."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tourledger.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property, and the same set as a regular expression.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match; return null if there is no match or the group is empty."""
    return blank_to_null(F.regexp_extract(text, pattern, group))


def comma_pieces(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty tokens, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(rf"[^,{SPACE}](?:[^,]*[^,{SPACE}])?"), 0)


def _fold_to_ascii_arrow(texts: pa.Array) -> pa.Array:
    decomposed = pc.utf8_normalize(texts, form="NFKD")
    return pc.ascii_lower(pc.replace_substring_regex(decomposed, r"[^\x00-\x7f]+", ""))


def fold_to_ascii(text: ColumnOrName) -> Column:
    """Convert text to lowercase ASCII by applying NFKD normalization and dropping non-ASCII characters.

    Spark has no built-in Unicode normalization, so this function uses an Arrow UDF.
    """
    return F.arrow_udf(_fold_to_ascii_arrow, StringType())(text)


def slugify(name: ColumnOrName) -> Column:
    """Convert a name to a URL slug such as 'elvo-dorn', stripping any accents."""
    return F.translate(
        F.regexp_replace(fold_to_ascii(name), "[^a-z0-9 -]", ""), " ", "-"
    )
