"""Schemas for the input tables and the master table.

Three raw column names are misleading: ``enrollments.enrollment_id`` holds a user ID,
``enrollments.learner_id`` holds an opportunity ID, and ``cohorts.cohort_id`` is a constant.
"""

from datetime import datetime, timezone

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Export time of the raw tables; audits flag anything later as a future date.
EXPORT_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Application statuses used by reports and alerts.
APPLIED = "Applied"
WAITLISTED = "Waitlisted"
REJECTED = "Rejected"
ALLOCATED = "Allocated"
STARTED = "Started"
COMPLETED = "Completed"
DROPPED_OUT = "Dropped Out"
WITHDRAWN = "Withdrawn"

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(18, 6)
DATE = DateType()
TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to SQL type strings, the format used to declare stored tables."""
    return {field.name: field.dataType.simpleString() for field in schema}


ACCOUNTS = _schema(
    user_id=TEXT,
    email=TEXT,
    gender=TEXT,
    user_create_date=TEXT,
    user_modified_last_date=TEXT,
    birth_date=TEXT,
    city=TEXT,
    zipcode=TEXT,
    state=TEXT,
)
LEARNERS = _schema(
    learner_id=TEXT, country=TEXT, degree=TEXT, institution=TEXT, major=TEXT
)
ENROLLMENTS = _schema(
    enrollment_id=TEXT,
    learner_id=TEXT,
    assigned_cohort=TEXT,
    apply_date=TEXT,
    status=TEXT,
)
OPPORTUNITIES = _schema(
    opportunity_id=TEXT,
    opportunity_name=TEXT,
    category=TEXT,
    opportunity_code=TEXT,
    tracking_questions=TEXT,
)
COHORTS = _schema(
    cohort_id=TEXT, cohort_code=TEXT, start_date=TEXT, end_date=TEXT, size=INT
)
CAMPAIGNS = _schema(
    ad_account_name=TEXT,
    campaign_name=TEXT,
    delivery_status=TEXT,
    delivery_level=TEXT,
    reach=BIGINT,
    outbound=BIGINT,
    empty=BIGINT,
    result_type=TEXT,
    result=BIGINT,
    cost_per_result=MONEY,
    amount_spent_aed=MONEY,
    cost_per_link_click=MONEY,
    reporting_starts=TEXT,
)
DELIVERED_FILES = _schema(file_name=TEXT, landed_at=TIMESTAMP, file_text=TEXT)
ENROLLMENT_UPDATES = _schema(
    update_id=BIGINT,
    change_type=TEXT,
    **_get_field_types(ENROLLMENTS),
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
ACCOUNT_UPDATES = _schema(
    update_id=BIGINT, **_get_field_types(ACCOUNTS), received_at=TIMESTAMP
)

INPUT_SCHEMAS = {
    "accounts": ACCOUNTS,
    "learners": LEARNERS,
    "enrollments": ENROLLMENTS,
    "opportunities": OPPORTUNITIES,
    "cohorts": COHORTS,
    "campaigns": CAMPAIGNS,
    "campaign_exports": DELIVERED_FILES,
    "cohort_exports": DELIVERED_FILES,
    "enrollment_updates": ENROLLMENT_UPDATES,
    "account_updates": ACCOUNT_UPDATES,
}
MASTER_SOURCES = ("accounts", "learners", "enrollments", "opportunities", "cohorts")
RAW_TABLES = (*MASTER_SOURCES, "campaigns")
FEEDS = ("enrollment_updates", "account_updates")

# Staging table keys that must be populated and unique for a load to proceed.
STAGING_KEYS = {"accounts": ("user_id",), "opportunities": ("opportunity_id",)}

CAMPAIGN_LABELS = (
    "ad_account_name",
    "campaign_name",
    "delivery_status",
    "delivery_level",
    "result_type",
)
CAMPAIGN_MEASURES = tuple(field.name for field in CAMPAIGNS if field.dataType != TEXT)

MASTER = _schema(
    user_id=TEXT,
    email=TEXT,
    gender=TEXT,
    birth_date=DATE,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    degree=TEXT,
    institution=TEXT,
    major=TEXT,
    opportunity_code=TEXT,
    opportunity_name=TEXT,
    category=TEXT,
    tracking_questions=TEXT,
    apply_date=TIMESTAMP,
    status=TEXT,
    cohort_code=TEXT,
    start_date=DATE,
    end_date=DATE,
    size=INT,
    user_created_date=TIMESTAMP,
    user_last_modified_date=TIMESTAMP,
)
MASTER_COLUMNS = tuple(MASTER.names)
MASTER_KEY = ("user_id", "opportunity_code", "cohort_code")
