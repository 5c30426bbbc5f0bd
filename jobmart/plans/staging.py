"""Typed posting tables built from the raw posting store.

``stage`` keeps one row per payload ``jobId``: the latest landed version
(``keep='latest'``) or the first (``keep='first'``), then types the kept
row. A strict build still checks the salaries and date of every raw row, as
a database evaluating the select list over every row would, so an
unreadable value anywhere in the store fails it; the check is made before
the shuffle on a small parse of those fields, and only the key, landing
time and payload text are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.payload import (job_key_text, parse_day_first, parse_salary,
                                       payload, search_text, unreadable_date, unreadable_salary,
                                       whole_salary)
from jobmart.operators.dedup import first_per_key, latest_per_key
from jobmart.operators.matching import match_skills
from jobmart.schemas import STAGED_COLUMNS


def payload_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with the payload parsed into a struct column ``p``."""
    return raw.select("job_id", "source", "job_data", "ingested_at",
                      payload("job_data").alias("p"))


def typed_fields(p: str = "p", *, strict: bool = True) -> list:
    """Staged fields of a parsed payload (everything but ``source``)."""
    c = F.col(p)
    return [
        job_key_text(c.getField("jobId")).alias("job_id"),
        c.getField("jobTitle").alias("title"),
        c.getField("employerName").alias("company_name"),
        c.getField("locationName").alias("location"),
        parse_salary(c.getField("minimumSalary"), strict=strict).alias("salary_min"),
        parse_salary(c.getField("maximumSalary"), strict=strict).alias("salary_max"),
        c.getField("jobDescription").alias("description"),
        parse_day_first(c.getField("date"), strict=strict).alias("posted_date"),
        c.getField("jobUrl").alias("job_url"),
    ]


CHECKED_FIELDS = ("jobId string, minimumSalary string, maximumSalary string, date string, "
                  "expirationDate string")


def keyed_rows(raw: DataFrame, *, strict: bool = True, require_key: bool = False,
               check_expiration: bool = False) -> DataFrame:
    """Raw rows keyed by payload ``jobId`` as text, checked when ``strict``.

    Only the key and the checked fields are parsed here, before rows are
    shuffled to pick one per posting. A strict check fails the job on any
    unreadable salary or date (and expiry date when ``check_expiration``);
    ``require_key`` fails it on a posting without ``jobId``. The checks ride
    on the key so every raw row is validated without carrying typed fields
    through the shuffle. The small parse is projected on its own so each
    payload is parsed once.
    """
    small = raw.select("source", "job_id", "job_data", "ingested_at",
                       F.from_json("job_data", CHECKED_FIELDS).alias("__k"))
    k = F.col("__k")
    key = job_key_text(k.getField("jobId"))

    if strict:
        bad = (unreadable_salary(k.getField("minimumSalary")) | unreadable_salary(k.getField("maximumSalary"))
               | unreadable_date(k.getField("date")))
        if check_expiration:
            bad = bad | unreadable_date(k.getField("expirationDate"))
        message = F.concat(F.lit("unreadable salary or date in posting: "), F.col("job_data"))
        key = F.when(bad, F.raise_error(message)).otherwise(key)
    if require_key:
        key = F.when(k.getField("jobId").isNull(), F.raise_error(
            F.concat(F.lit("posting without jobId: "), F.col("job_data")))).otherwise(key)
    return small.select(key.alias("job_id"), "source", F.col("job_id").alias("raw_job_id"),
                        "job_data", "ingested_at")


def stage_with_extras(raw: DataFrame, *, keep: str = "latest", strict: bool = True) -> DataFrame:
    """Staged rows plus the kept row's raw columns and extra payload fields.

    Extra columns: ``raw_job_id``, ``job_data``, ``ingested_at``,
    ``expiration_date`` (lenient) and ``employer_id`` (bigint or NULL).
    One row per key is picked on (key, landing time, payload) alone; the
    kept rows are then parsed in full.
    """
    keyed = keyed_rows(raw, strict=strict).withColumnRenamed("job_id", "__key")
    pick = latest_per_key if keep == "latest" else first_per_key
    kept = pick(keyed, ["__key"], "ingested_at", "job_data")
    # The public key is read again from the kept payload rather than taken
    # from the partition key: a later filter on job_id (a join's null check,
    # say) then depends on the payload, stays above the window and touches
    # only kept rows instead of being pushed into the scan of the raw store.
    parsed = kept.select("source", "raw_job_id", "job_data", "ingested_at",
                         payload("job_data").alias("p"))
    return parsed.select(
        *typed_fields(strict=strict),
        "source", "raw_job_id", "job_data", "ingested_at",
        parse_day_first(F.col("p").getField("expirationDate"), strict=False).alias("expiration_date"),
        F.col("p").getField("employerId").try_cast("bigint").alias("employer_id"),
    )


def stage(raw: DataFrame, *, keep: str = "latest", strict: bool = True) -> DataFrame:
    """The typed, deduplicated posting table (ten staged columns)."""
    return stage_with_extras(raw, keep=keep, strict=strict).select(*STAGED_COLUMNS)


def job_skills(staged: DataFrame, terms: DataFrame) -> DataFrame:
    """Bridge of staged postings to the dictionary skills they mention.

    Staged ids are unique and dictionary ids are unique, so the pairs are
    distinct without a further shuffle.
    """
    texts = staged.select("job_id", search_text("title", "description").alias("search_text"))
    return match_skills(texts, terms)


def legacy_stage(raw: DataFrame) -> DataFrame:
    """Latest version per posting typed the older way.

    Whole-number salaries (halves to even), an expiry date, no source. A
    posting without ``jobId`` fails, as does an unreadable salary or date.
    """
    keyed = keyed_rows(raw, require_key=True, check_expiration=True).withColumnRenamed("job_id", "__key")
    kept = latest_per_key(keyed, ["__key"], "ingested_at", "job_data")
    p = F.col("p")
    return kept.select(payload("job_data").alias("p")).select(
        job_key_text(p.getField("jobId")).alias("job_id"),
        p.getField("jobTitle").alias("title"),
        p.getField("employerName").alias("company_name"),
        p.getField("locationName").alias("location"),
        whole_salary(parse_salary(p.getField("minimumSalary"))).alias("salary_min"),
        whole_salary(parse_salary(p.getField("maximumSalary"))).alias("salary_max"),
        p.getField("jobDescription").alias("description"),
        parse_day_first(p.getField("date")).alias("posted_date"),
        parse_day_first(p.getField("expirationDate")).alias("expiration_date"),
        p.getField("jobUrl").alias("job_url"),
    )
