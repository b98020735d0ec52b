"""Declared schemas of the twelve raw source extracts.

Ids and codes are text (leading zeros and '+' matter), counts and codes that are
numbers are integers, money and ratios are double, due dates are dates and all
times are timestamps without zone.  Individual, company and insurance times hold
local wall-clock time; every other time holds UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


_PERSON_HEAD = (
    ("id", S), ("name", S), ("email", S), ("phone_number", S), ("country_id", S),
    ("province_id", S), ("city_id", S), ("district_id", S), ("is_borrower", B),
    ("is_lender", B), ("identity_card_type", S),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "loan": _schema(
        ("loan_id", S), ("borrower_account_id", S), ("loan_type_id", S), ("tenor", I),
        ("nominal_request", D), ("nominal_loan", D), ("grade", S), ("repayment_mode", S),
        ("movement_status_id", I), ("created_at", TS), ("updated_at", TS),
    ),
    "loan_movement": _schema(
        ("id", S), ("loan_id", S), ("movement_id", S), ("created_at", TS), ("updated_at", TS),
    ),
    "disbursement": _schema(
        ("id", S), ("loan_id", S), ("bank_id", S), ("disbursement_method", S), ("status", S),
        ("approver_id", S), ("escrow_id", S), ("created_at", TS), ("updated_at", TS),
    ),
    "loanhub_loan": _schema(
        ("id", S), ("loan_id", S), ("loan_reference_id", S), ("partner_id", S),
        ("partner_commission_pa", D), ("created_at", TS), ("updated_at", TS),
    ),
    "fund": _schema(
        ("id", S), ("loan_id", S), ("lender_account_id", S), ("nominal", D), ("fund_ratio", D),
        ("status", S), ("created_at", TS), ("updated_at", TS),
    ),
    "fund_record": _schema(
        ("id", S), ("funding_id", S), ("amount", D), ("is_settled", B), ("is_signed", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "insurance": _schema(
        ("id", S), ("loan_id", S), ("premium", D), ("vendor", S), ("status", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "individual": _schema(*_PERSON_HEAD, ("created_at", TS), ("updated_at", TS)),
    "company": _schema(
        *_PERSON_HEAD, ("founded", S), ("pic_name", S), ("nib_number", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "repayment_schedule": _schema(
        ("id", S), ("loan_id", S), ("installment_no", I), ("due_date", DATE),
        ("due_principal", D), ("due_interest", D), ("due_amount", D),
    ),
    "repayment": _schema(
        ("id", S), ("loan_id", S), ("transfer_id", S), ("paid_at", TS), ("amount", D),
        ("payment_channel", S),
    ),
    "credit_assessment": _schema(
        ("id", S), ("customer_id", S), ("assessed_at", TS), ("credit_score", I), ("grade", S),
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
