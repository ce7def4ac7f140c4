"""Explicit schemas for the input and output tables, so jobs avoid schema inference scans."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


REPORT = build_schema(
    patient_id=BIGINT,
    drug_id=BIGINT,
    event_date=STRING,
    symptoms=STRING,
    severity=STRING,
    outcome=STRING,
    reported_by=STRING,
)
# Ordered by ascending cardinality, which gives the best compression.
REPORT_STRING_COLUMNS = ("reported_by", "severity", "outcome", "event_date", "symptoms")
RECEIVED_REPORT = build_schema(REPORT, received_at=TIMESTAMP)
PATIENT = build_schema(
    patient_id=BIGINT,
    age=BIGINT,
    gender=STRING,
    weight_kg=DOUBLE,
    has_diabetes=BOOLEAN,
    has_hypertension=BOOLEAN,
    has_kidney_disease=BOOLEAN,
)
DRUG = build_schema(
    drug_id=BIGINT,
    drug_name=STRING,
    drug_class=STRING,
    manufacturer=STRING,
    approval_year=BIGINT,
    black_box_warning=BOOLEAN,
)
BRONZE = {"adverse_events": REPORT, "patients": PATIENT, "drugs": DRUG}

CHANGE_HEADER = build_schema(change_seq=BIGINT, op=STRING, changed_at=TIMESTAMP)
PATIENT_CHANGE = build_schema(CHANGE_HEADER, PATIENT)
DRUG_CHANGE = build_schema(CHANGE_HEADER, DRUG)
UPLOAD_LINE = build_schema(
    file_name=STRING,
    line_no=BIGINT,
    folder=STRING,
    landed_at=TIMESTAMP,
    line_text=STRING,
)
WEIGHT_PROPOSAL = build_schema(proposal=STRING, kind=STRING, term=STRING, weight=INT)
PRESCRIPTION = build_schema(drug_id=BIGINT, month=DATE, patients_treated=BIGINT)
SUBMISSION = build_schema(REPORT, submitted_at=TIMESTAMP)

PATIENT_CONTEXT = build_schema(
    select_fields(
        PATIENT,
        "age",
        "gender",
        "has_diabetes",
        "has_hypertension",
        "has_kidney_disease",
    ),
    patient_risk_score=INT,
)
DRUG_CONTEXT = build_schema(
    select_fields(DRUG, "drug_name", "drug_class", "manufacturer", "black_box_warning"),
    drug_risk_score=INT,
)
SILVER = build_schema(
    select_fields(
        REPORT,
        "drug_id",
        "patient_id",
        "event_date",
        "outcome",
        "reported_by",
        "severity",
        "symptoms",
    ),
    build_schema(severity_score=INT),
    PATIENT_CONTEXT,
    DRUG_CONTEXT,
    total_score=INT,
    risk_tier=STRING,
    fda_reportable=BOOLEAN,
    reporting_deadline=STRING,
)

SIGNAL_KEY = ("drug_id", "drug_name", "drug_class")
SIGNALS = build_schema(
    select_fields(DRUG, *SIGNAL_KEY),
    total_events=BIGINT,
    deaths=BIGINT,
    high_risk_events=BIGINT,
    fda_reportable_count=BIGINT,
    avg_severity_score=DOUBLE,
    max_severity_score=INT,
    unique_patients_affected=BIGINT,
    signal_strength=STRING,
    requires_investigation=BOOLEAN,
)
REPORTABLE_EVENT = select_fields(
    SILVER,
    "patient_id",
    "drug_id",
    "drug_name",
    "event_date",
    "symptoms",
    "severity",
    "outcome",
    "total_score",
    "risk_tier",
    "reporting_deadline",
    "age",
    "gender",
    "black_box_warning",
    "reported_by",
)
WORKLIST = build_schema(REPORTABLE_EVENT, days_until_deadline=INT)
TRENDS = build_schema(
    year_month=STRING,
    total_events=BIGINT,
    deaths=BIGINT,
    high_risk_events=BIGINT,
    avg_severity=DOUBLE,
    fda_reportable_events=BIGINT,
)
