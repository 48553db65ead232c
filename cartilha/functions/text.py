"""String normalization for names and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's trim removes plain spaces only.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_text(column: str) -> Column:
    """Cast an identifier or code to string without trimming or padding it."""
    return F.col(column).cast("string")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def state_code(text: Column | str) -> Column:
    """Normalize a state code by trimming and uppercasing it."""
    return F.upper(strip(text))


def loose_label(text: Column | str) -> Column:
    """Trim and lowercase a Portuguese label, removing both precomposed and combining accents."""
    normalized = F.regexp_replace(F.lower(strip(text)), r"\p{M}", "")
    return F.translate(normalized, "áàâãéêíóôõúüç", "aaaaeeiooouuc")
