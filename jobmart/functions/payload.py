"""Column expressions that read posting payloads and captured responses.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.schemas import DISCOVERY_BODY, PAGE_BODY, PAYLOAD, PAYLOAD_KEYS

# Day-first dates with one or two digit day and month: 2/3/2025 and 02/03/2025.
DAY_FIRST = "d/M/yyyy"
DATE_TEXT = r"^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*$"
# Plain and exponent notation; no hexadecimal, no type suffix (500d), no NaN or Infinity.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload(job_data: Column | str) -> Column:
    """Parse a posting's JSON text into a struct of text fields.

    Keys missing from the object and JSON nulls read as NULL; keys not named
    in the schema are ignored. Catalyst prunes the fields nobody reads.
    """
    return F.from_json(_col(job_data), PAYLOAD)


def payload_columns(parsed: Column | str) -> list[Column]:
    """The payload struct flattened into named text columns."""
    p = _col(parsed)
    return [p.getField(key).alias(name) for name, key in PAYLOAD_KEYS.items()]


def job_key_text(payload_job_id: Column | str) -> Column:
    """The posting key as text: the digits of a JSON number or numeric string."""
    text = _col(payload_job_id)
    return F.coalesce(text.try_cast("bigint").cast("string"), text)


def job_key_long(payload_job_id: Column | str, *, required: bool = True) -> Column:
    """The posting key as bigint; a missing key fails the job when required."""
    text = _col(payload_job_id)
    value = text.cast("bigint")
    if not required:
        return text.try_cast("bigint")
    return F.when(text.isNull(), F.raise_error(F.lit("posting without jobId"))).otherwise(value)


def parse_salary(text: Column | str, *, strict: bool = True) -> Column:
    """A salary from a JSON number or numeric string; '' reads as NULL.

    Strict parsing fails the job on anything else; lenient parsing turns it
    into NULL.
    """
    value = F.nullif(_col(text), F.lit(""))
    number = F.when(value.rlike(NUMBER_TEXT), value.try_cast("double"))
    return _or_fail(value, number, "unreadable salary: ") if strict else number


def _or_fail(text: Column, value: Column, message: str) -> Column:
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(message), text))).otherwise(value)


def unreadable_salary(text: Column) -> Column:
    return text.isNotNull() & (text != "") & parse_salary(text, strict=False).isNull()


def unreadable_date(text: Column) -> Column:
    return text.isNotNull() & parse_day_first(text, strict=False).isNull()


def parse_day_first(text: Column | str, *, strict: bool = True) -> Column:
    """A day-first date; strict parsing fails on an invalid date."""
    c = _col(text)
    day = F.when(c.rlike(DATE_TEXT), F.try_to_date(F.trim(c), DAY_FIRST))
    return _or_fail(c, day, "unreadable date: ") if strict else day


def whole_salary(value: Column | str) -> Column:
    """A salary rounded to a whole number, halves to the even neighbour."""
    return F.bround(_col(value), 0).cast("int")


def search_text(title: Column | str, description: Column | str) -> Column:
    """Lower-cased title, one space, description; NULL reads as empty."""
    return F.lower(F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                            F.coalesce(_col(description), F.lit(""))))


def run_date(run_id: Column | str) -> Column:
    """The run date of a run attempt id: its first eight digits as yyyyMMdd."""
    return F.to_date(F.substring(_col(run_id).cast("string"), 1, 8), "yyyyMMdd")


def page_body(body: Column | str, status: Column | str = "status") -> Column:
    """Parse a successful result page body; a malformed 200 body fails the job.

    The parse is guarded by the row's own status, so failed pages (HTML or
    plain-text bodies) are never parsed, even when Catalyst evaluates a
    predicate derived from this expression early, below a join.
    """
    text = _col(body)
    blank = F.raise_error(F.lit("blank body of a successful page"))
    parsed = F.when(text.rlike(r"^\s*$"), blank).otherwise(F.from_json(text, PAGE_BODY, {"mode": "FAILFAST"}))
    return F.when(_col(status) == 200, parsed)


def discovery_total(body: Column | str, status: Column | str = "status") -> Column:
    """The announced total of a 200 discovery body; not JSON with an integer fails."""
    parsed = F.from_json(_col(body), DISCOVERY_BODY, {"mode": "FAILFAST"})
    total = parsed.getField("totalResults")
    checked = F.when(total.isNull(), F.raise_error(
        F.concat(F.lit("discovery body without an integer totalResults: "),
                 F.coalesce(_col(body), F.lit("NULL"))))).otherwise(total)
    return F.when(_col(status) == 200, checked)


def monday_of(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
