"""Declared schemas of the inputs and of the published snapshot.

Inputs are read with these schemas instead of inferring them, so a changed
upstream type fails at the scan and column pruning works from the first run.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AMOUNT = T.DecimalType(18, 2)
#: Sum of amounts, as Spark types a SUM over DECIMAL(18,2).
AMOUNT_SUM = T.DecimalType(28, 2)

INPUTS: dict[str, T.StructType] = {
    "case_event": _struct(
        ("ce_serial", _L), ("ce_start", _TS), ("ce_site", _S), ("ce_status", _S), ("ce_created", _TS)
    ),
    "case_procedure": _struct(("cx_serial", _L), ("cx_ce_serial", _L), ("cx_key", _L), ("cx_quantity", _I)),
    "exams": _struct(
        ("ex_serial", _L), ("ex_code", _S), ("ex_type", _S), ("ex_description", _S), ("ex_active", T.BooleanType())
    ),
    "account_transact": _struct(("at_serial", _L), ("at_source_key", _L), ("at_type", _S), ("at_created", _TS)),
    "account_journal": _struct(
        ("jo_serial", _L),
        ("jo_at_serial", _L),
        ("jo_ref_key", _L),
        ("jo_amount", AMOUNT),
        ("jo_account", _S),
        ("jo_posted", _TS),
        ("jo_memo", _S),
    ),
    "clinics": _struct(("sl_key", _S), ("clinic_short", _S), ("clinic_description", _S)),
    "modalities": _struct(("sl_key", _S), ("modality_short", _S), ("modality_description", _S)),
    "budget": _struct(
        ("date", _DATE),
        ("clinic", _S),
        ("modality", _S),
        ("budget_exams_amount", _D),
        ("budget_revenue_amount", _D),
    ),
    "fiscal_dates": _struct(
        ("date_value", _DATE),
        ("year", _I),
        ("month", _I),
        ("day", _I),
        ("day_name", _S),
        ("month_name", _S),
        ("week_number", _I),
        ("financial_year", _S),
        ("financial_week", _I),
    ),
    "public_holidays": _struct(("date_value", _S), ("public_holiday", _S)),
}

#: Tables of the operational systems (they grow with activity).
OPERATIONAL = ("case_event", "case_procedure", "exams", "account_transact", "account_journal")
#: Planning and reference inputs of the snapshot.
PLANNING = ("clinics", "modalities", "budget", "fiscal_dates", "public_holidays")

# Daily fact at (day, site, exam type) grain.
DAILY_FACT = _struct(
    ("month", _I),
    ("day", _I),
    ("ce_start", _DATE),
    ("ce_site", _S),
    ("ex_type", _S),
    ("exams", _L),
    ("revenue", AMOUNT_SUM),
)

# The reporting table: 24 columns in this order. Only ``date`` is NOT NULL.
SNAPSHOT = T.StructType(
    [T.StructField("date", _DATE, False)]
    + [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("year", _I),
            ("month", _I),
            ("day", _I),
            ("day_name", _S),
            ("month_name", _S),
            ("week_number", _I),
            ("financial_year", _S),
            ("financial_week", _I),
            ("MTD", _I),
            ("FYTD", _I),
            ("clinic_key", _S),
            ("clinic", _S),
            ("clinic_description", _S),
            ("modality_key", _S),
            ("modality", _S),
            ("modality_description", _S),
            ("budget_exams", _D),
            ("budget_revenue", _D),
            ("exams", _D),
            ("revenue", _D),
            ("exams_prior", _D),
            ("revenue_prior", _D),
            ("public_holiday", _S),
        ]
    ]
)

SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT.fields)

#: Maximum text length of the reporting table's character columns.
SNAPSHOT_WIDTHS: dict[str, int] = {
    "clinic_key": 10,
    "modality_key": 10,
    "day_name": 10,
    "month_name": 10,
    "financial_year": 50,
    "public_holiday": 50,
    "clinic": 100,
    "clinic_description": 100,
    "modality": 100,
    "modality_description": 100,
}

#: Column types of the reporting table in a relational database.
SNAPSHOT_SQL_TYPES: dict[str, str] = {
    "date": "DATE NOT NULL",
    "year": "INT",
    "month": "INT",
    "day": "INT",
    "day_name": "VARCHAR(10)",
    "month_name": "VARCHAR(10)",
    "week_number": "INT",
    "financial_year": "VARCHAR(50)",
    "financial_week": "INT",
    "MTD": "INT",
    "FYTD": "INT",
    "clinic_key": "VARCHAR(10)",
    "clinic": "VARCHAR(100)",
    "clinic_description": "VARCHAR(100)",
    "modality_key": "VARCHAR(10)",
    "modality": "NVARCHAR(100)",
    "modality_description": "VARCHAR(100)",
    "budget_exams": "FLOAT(53)",
    "budget_revenue": "FLOAT(53)",
    "exams": "FLOAT(53)",
    "revenue": "FLOAT(53)",
    "exams_prior": "FLOAT(53)",
    "revenue_prior": "FLOAT(53)",
    "public_holiday": "VARCHAR(50)",
}
