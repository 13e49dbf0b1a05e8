"""Shared clean-up of raw hotel rows.

Every text column is trimmed of white space of any kind; key and code columns are also upper-cased,
so padding and case never matter downstream. NULLs stay NULL and no row is dropped or merged.
The work is one projection, fused into the scan stage by whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space removed by trimming: ASCII blanks and controls, next line, no-break space,
# Ogham space, the en/em space family, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Columns holding keys or codes: trimmed and upper-cased.
CODE_COLUMNS = frozenset(
    {
        "code", "room_no", "currency", "status", "side", "opening_side", "type", "plan",
        "room_type", "voucher_no", "account_code", "parent_code",
    }
)


def clean_text(c: Column | str) -> Column:
    """Trim white space of any kind from both ends; inner spaces stay, NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def clean_code(c: Column | str) -> Column:
    """Trim and upper-case a key or code."""
    return F.upper(clean_text(c))


def conform(df: DataFrame) -> DataFrame:
    """Apply the clean-up to every text column of a raw table; types and row count unchanged.

    A snapshot's partition column (posting_month) is passed through untouched so filters on it
    still prune partitions.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name != "posting_month":
            fn = clean_code if f.name in CODE_COLUMNS else clean_text
            cols.append(fn(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
