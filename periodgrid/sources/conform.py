"""Conforming the seven snapshot extracts: rename columns, parse dates, and
turn missing markers into NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodgrid.functions import parse_typed_date

# Column renames per extract, as the reporting job applies them: calendar and
# holiday dates become ``date``; clinic and modality keys and short names
# become ``clinic_key``/``clinic`` and ``modality_key``/``modality``; fact codes
# become the dimension keys; prior measures get a ``_prior`` suffix; budget
# amounts lose their ``.amount`` (or ``_amount``) suffix.
EXTRACT_RENAMES: dict[str, dict[str, str]] = {
    "clinics": {"sl_key": "clinic_key", "clinic_short": "clinic"},
    "dates": {"date_value": "date"},
    "public_holidays": {"date_value": "date"},
    "modality": {"sl_key": "modality_key", "modality_short": "modality"},
    "prior_year": {
        "ce_start": "date",
        "ce_site": "clinic_key",
        "ex_type": "modality_key",
        "exams": "exams_prior",
        "revenue": "revenue_prior",
    },
    "current_year": {"ce_start": "date", "ce_site": "clinic_key", "ex_type": "modality_key"},
    "budget": {
        "budget_exams.amount": "budget_exams",
        "budget_revenue.amount": "budget_revenue",
        "budget_exams_amount": "budget_exams",
        "budget_revenue_amount": "budget_revenue",
    },
}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``mapping`` in one step: unknown names are ignored, dotted names
    work, and ``a -> b, b -> c`` gives ``b, c`` (no chaining)."""
    return df.toDF(*(mapping.get(c, c) for c in df.columns))


def conform_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Make ``column`` a DATE: text is parsed strictly (unreadable values become
    NULL), timestamps keep their day."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        value = parse_typed_date(column)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = F.col(column).cast(T.DateType())
    else:
        return df
    return df.withColumn(column, value)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in floating-point columns."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def conform_extract(df: DataFrame, name: str, renames: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Rename, parse the ``date`` column and clear NaN markers of one extract."""
    mapping = (renames or EXTRACT_RENAMES).get(name, {})
    return nan_to_null(conform_dates(rename_columns(df, mapping)))


def export_types(df: DataFrame, measures: tuple[str, ...], date_columns: tuple[str, ...] = ("date",)) -> DataFrame:
    """Types for hand-off to a file or a loose client: ``measures`` as DOUBLE,
    dates as ISO ``yyyy-MM-dd`` text."""
    fixes = {m: F.col(m).cast(T.DoubleType()) for m in measures if m in df.columns}
    fixes.update({d: F.date_format(d, "yyyy-MM-dd") for d in date_columns if d in df.columns})
    return df.withColumns(fixes)
