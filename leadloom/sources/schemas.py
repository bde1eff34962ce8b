"""Explicit schemas for the input tables. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "engagements": _struct(
        record_id=_LONG,
        snapshot_no=_INT,
        source=_STRING,
        profile_url=_STRING,
        first_name=_STRING,
        last_name=_STRING,
        full_name=_STRING,
        degree=_STRING,
        occupation=_STRING,
        posts_url=_STRING,
        comment_url=_STRING,
        comments=_STRING,
        seen_at=_STRING,
        last_commented_at=_STRING,
    ),
    "leads": _struct(
        lead_id=_LONG,
        slug=_STRING,
        job_title=_STRING,
        company_name=_STRING,
        company_id=_STRING,
        history=ArrayType(_struct(timestamp=_LONG)),
    ),
    "messages": _struct(
        message_id=_LONG,
        conversation_id=_STRING,
        sender_url=_STRING,
        sender_name=_STRING,
        recipient_urls=_STRING,
        recipient_name=_STRING,
        sent_at=_STRING,
    ),
    "contacts": _struct(
        row_id=_LONG,
        profile_key=_STRING,
        profile_url=_STRING,
        first_name=_STRING,
        last_name=_STRING,
        full_name=_STRING,
        degree=_STRING,
        job_title=_STRING,
        company_name=_STRING,
        company_id=_STRING,
        last_seen_date=_STRING,
        last_commented_at=_STRING,
        comment_urls=ArrayType(_STRING),
        comment_texts=ArrayType(_STRING),
        likes_company=_LONG,
        likes_personal=_LONG,
        comments_company=_LONG,
        comments_personal=_LONG,
        score=_DOUBLE,
        tags=_STRING,
    ),
    "contact_imports": _struct(
        import_id=_LONG,
        profile_key=_STRING,
        full_name=_STRING,
        job_title=_STRING,
        company_name=_STRING,
        tags=_STRING,
        score=_DOUBLE,
        signals=_struct(
            weights=ArrayType(_DOUBLE),
            fit=_struct(level=_DOUBLE, note=_STRING),
            visits=ArrayType(_struct(page=_STRING, dwell=_DOUBLE)),
        ),
    ),
    "crm_people": _struct(
        crm_id=_LONG,
        crm_name=_STRING,
        crm_url=_STRING,
        org_name=_STRING,
        add_time=_STRING,
    ),
    "connections": _struct(profile_key=_STRING, connected_on=DateType()),
    "dispositions": _struct(
        decision_id=_LONG,
        profile_key=_STRING,
        decided_at=_TIMESTAMP_NTZ,
        status=_STRING,
        reason=_STRING,
    ),
    "scrape_runs": _struct(
        run_id=_LONG,
        agent_id=_LONG,
        source=_STRING,
        launched_at=_TIMESTAMP_NTZ,
        log_text=_STRING,
    ),
    "saved_responses": _struct(
        response_id=_LONG,
        fetch_id=_LONG,
        kind=_STRING,
        url=_STRING,
        page_no=_INT,
        fetched_at=_TIMESTAMP_NTZ,
        body=_STRING,
    ),
    "host_calls": _struct(
        call_id=_LONG,
        called_at=_TIMESTAMP_NTZ,
        action=_STRING,
        request_body=_STRING,
        status=_INT,
        response_body=_STRING,
    ),
    "erasure_requests": _struct(
        request_id=_LONG, requested_at=_TIMESTAMP_NTZ, profile_url=_STRING
    ),
}
