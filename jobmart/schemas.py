"""Declared schemas of the stored tables and of the JSON payloads."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw posting store: one whole JSON posting per row, append-only.
RAW_POSTINGS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("job_data", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Skill dictionary.
SKILL_TERMS = T.StructType([
    T.StructField("skill_id", T.LongType()),
    T.StructField("skill_name", T.StringType()),
])

# Payload keys read from a posting, each kept as text. A JSON string keeps
# its value, a number its decimal text, an object or array its JSON text.
PAYLOAD_KEYS = {
    "payload_job_id": "jobId",
    "employer_id_text": "employerId",
    "title": "jobTitle",
    "company_name": "employerName",
    "location": "locationName",
    "salary_min_text": "minimumSalary",
    "salary_max_text": "maximumSalary",
    "description": "jobDescription",
    "date_text": "date",
    "expiration_text": "expirationDate",
    "job_url": "jobUrl",
}

PAYLOAD = T.StructType([T.StructField(key, T.StringType()) for key in PAYLOAD_KEYS.values()])

# Body of a result page: the announced total and each posting kept as JSON text.
PAGE_BODY = T.StructType([
    T.StructField("totalResults", T.LongType()),
    T.StructField("results", T.ArrayType(T.StringType())),
])

# Body of a discovery request.
DISCOVERY_BODY = T.StructType([T.StructField("totalResults", T.LongType())])

# Typed staging table, latest (or first) landed version per posting.
STAGED_JOBS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("posted_date", T.DateType()),
    T.StructField("job_url", T.StringType()),
    T.StructField("source", T.StringType()),
])

STAGED_COLUMNS = [f.name for f in STAGED_JOBS.fields]

# Older append-only staging table: whole-number salaries and an expiry date.
LEGACY_JOBS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("salary_min", T.IntegerType()),
    T.StructField("salary_max", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("posted_date", T.DateType()),
    T.StructField("expiration_date", T.DateType()),
    T.StructField("job_url", T.StringType()),
])

JOB_SKILLS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("skill_id", T.LongType()),
])

# Older marts with fixed declared types.
LEGACY_SALARY_BY_LOCATION = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("avg_salary", T.IntegerType()),
])
LEGACY_JOBS_PER_DAY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("jobs_posted", T.IntegerType()),
])
LEGACY_SKILL_DEMAND = T.StructType([
    T.StructField("skill_name", T.StringType()),
    T.StructField("job_count", T.IntegerType()),
])

# Captured requests.
SEARCH_DISCOVERY = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("keyword_ord", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
RESULT_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("keyword_ord", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
