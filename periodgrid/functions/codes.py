"""Normalisation of clinic and modality codes keyed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_code(col: Column | str) -> Column:
    """Upper-case a code, then strip leading and trailing spaces.

    Only the space character is stripped; tabs and other characters stay, so a
    code typed with a trailing tab remains a separate, unknown code. NULL stays
    NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.upper(c))
