"""String normalization and SQL quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(text))


def quote_name(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
