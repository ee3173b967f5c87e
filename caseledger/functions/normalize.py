"""Name normalization used to reconcile log names with roster names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def norm_text(x: str | None) -> str | None:
    """NFC form, outer white space trimmed, inner runs made one space, full Unicode lower case."""
    if x is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", x).strip()).lower()


@pandas_udf(StringType())
def norm_name(s: pd.Series) -> pd.Series:
    """Vectorized ``norm_text`` (Spark SQL has no Unicode normalization function)."""
    return s.map(norm_text, na_action="ignore")


def norm_name_col(c: Column) -> Column:
    return norm_name(c)
