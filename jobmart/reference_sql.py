"""Plain-SQL statements of what several jobs compute, for checking them.

Each constant is a DuckDB query over views named after the input tables
(``raw_postings``, ``skill_terms``, ``search_discovery``, ``result_pages``, ``agency_feed``)
and returns the same columns as the job of the same name in
:mod:`jobmart.jobs`. They are written for clarity, not speed, and are used
by the test-suite to compare the Spark jobs with an independent engine.
"""

from __future__ import annotations

# Payload fields of every raw row, as text.
_RAW_FIELDS = """
raw_fields AS (
  SELECT job_id AS raw_job_id, source, job_data, ingested_at,
    json_extract_string(job_data, '$.jobId') AS jid,
    json_extract_string(job_data, '$.jobTitle') AS title,
    json_extract_string(job_data, '$.employerName') AS company_name,
    json_extract_string(job_data, '$.locationName') AS location,
    json_extract_string(job_data, '$.minimumSalary') AS smin,
    json_extract_string(job_data, '$.maximumSalary') AS smax,
    json_extract_string(job_data, '$.jobDescription') AS description,
    json_extract_string(job_data, '$.date') AS dtext,
    json_extract_string(job_data, '$.expirationDate') AS etext,
    json_extract_string(job_data, '$.jobUrl') AS job_url
  FROM raw_postings)"""


def _staged(order: str, cast: str = "CAST", date_fn: str = "strptime") -> str:
    return f"""
WITH {_RAW_FIELDS},
keyed AS (
  SELECT *, coalesce(CAST(TRY_CAST(jid AS BIGINT) AS VARCHAR), jid) AS job_id FROM raw_fields),
ranked AS (
  SELECT job_id, title, company_name, location,
    {cast}(NULLIF(smin, '') AS DOUBLE) AS salary_min,
    {cast}(NULLIF(smax, '') AS DOUBLE) AS salary_max,
    description, CAST({date_fn}(dtext, '%d/%m/%Y') AS DATE) AS posted_date, job_url, source,
    row_number() OVER (PARTITION BY job_id ORDER BY {order}, job_data) AS rn
  FROM keyed)
SELECT job_id, title, company_name, location, salary_min, salary_max, description,
       posted_date, job_url, source
FROM ranked WHERE rn = 1"""


STAGED_POSTINGS = _staged("ingested_at DESC NULLS FIRST")
FIRST_WINS_STAGED_POSTINGS = _staged("ingested_at ASC NULLS LAST")
LENIENT_STAGED_POSTINGS = _staged("ingested_at DESC NULLS FIRST", "TRY_CAST", "try_strptime")

JOB_SKILLS = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT DISTINCT s.job_id, t.skill_id
FROM stg s JOIN skill_terms t
  ON length(t.skill_name) >= 3
 AND lower(coalesce(s.title, '') || ' ' || coalesce(s.description, '')) LIKE '%' || t.skill_name || '%'"""

SKILL_DEMAND = f"""
WITH stg AS ({STAGED_POSTINGS}), bridge AS ({JOB_SKILLS})
SELECT t.skill_name, count(*)::BIGINT AS job_count
FROM bridge b JOIN skill_terms t USING (skill_id) JOIN stg s ON s.job_id = b.job_id
GROUP BY t.skill_name"""

SKILL_DEMAND_RANKED = f"""
WITH d AS ({SKILL_DEMAND})
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill_name) AS INTEGER) AS position, skill_name, job_count
FROM d"""

SALARY_BY_LOCATION = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT location, CAST(round_even(avg(salary_max), 0) AS INTEGER) AS avg_salary
FROM stg GROUP BY location"""

SALARY_BY_LOCATION_FIRST_WINS = f"""
WITH stg AS ({FIRST_WINS_STAGED_POSTINGS})
SELECT location, CAST(round_even(avg(salary_max), 0) AS INTEGER) AS avg_salary
FROM stg GROUP BY location"""

JOBS_PER_DAY = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT posted_date, count(job_id)::BIGINT AS job_count FROM stg GROUP BY posted_date"""

JOBS_PER_DAY_ROLLING_7D = f"""
WITH daily AS ({JOBS_PER_DAY}),
d AS (SELECT * FROM daily WHERE posted_date IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(posted_date), max(posted_date), INTERVAL 1 DAY)) AS DATE) AS posted_date FROM d),
filled AS (SELECT c.posted_date, coalesce(d.job_count, 0)::BIGINT AS job_count FROM cal c LEFT JOIN d USING (posted_date))
SELECT posted_date, job_count,
  sum(job_count) OVER (ORDER BY posted_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7d,
  sum(job_count) OVER (ORDER BY posted_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS rolling_mean_7d
FROM filled"""

POSTING_FIELDS = f"""
WITH {_RAW_FIELDS}
SELECT raw_job_id AS job_id, source, ingested_at, jid AS payload_job_id, title, company_name, location,
       smin AS salary_min_text, smax AS salary_max_text, description, dtext AS date_text,
       etext AS expiration_text, job_url
FROM raw_fields"""

PAGE_PLAN = """
WITH ok AS (
  SELECT run_id, keyword_ord, keyword, CAST(json_extract(body, '$.totalResults') AS BIGINT) AS total
  FROM search_discovery WHERE status = 200)
SELECT run_id, keyword_ord, keyword, CAST(unnest(range(1, CAST(ceil(total / 100.0) AS BIGINT) + 1)) AS INTEGER) AS page
FROM ok WHERE total > 0"""

PAGE_CUTOFF = f"""
WITH plan AS ({PAGE_PLAN}),
idx AS (SELECT DISTINCT request_id, run_id, keyword_ord, page, status FROM result_pages),
planned AS (SELECT i.* FROM idx i SEMI JOIN plan p USING (run_id, keyword_ord, page)),
ff AS (SELECT run_id, keyword_ord, min(page) AS first_failed FROM planned WHERE status <> 200
       GROUP BY run_id, keyword_ord)
SELECT p.request_id, p.run_id, p.keyword_ord, p.page, p.status
FROM planned p LEFT JOIN ff USING (run_id, keyword_ord)
WHERE ff.first_failed IS NULL OR p.page < ff.first_failed"""

# Postings on used pages without their JSON text: (run_id, keyword_ord, page, pos, job_id).
PAGE_POSTINGS = f"""
WITH cut AS ({PAGE_CUTOFF}),
bodies AS (SELECT DISTINCT ON (request_id) request_id, CASE WHEN status = 200 THEN body END AS body FROM result_pages),
arr AS (
  SELECT c.run_id, c.keyword_ord, c.page, CAST(json_extract(b.body, '$.results') AS JSON[]) AS a
  FROM cut c JOIN bodies b USING (request_id))
SELECT run_id, keyword_ord, page, CAST(unnest(range(len(a))) AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(unnest(a), '$.jobId') AS BIGINT) AS job_id
FROM arr WHERE a IS NOT NULL"""

LISTING_LIFETIME = f"""
WITH p AS ({PAGE_POSTINGS}),
r AS (SELECT job_id, keyword_ord, CAST(strptime(CAST(run_id AS VARCHAR)[1:8], '%Y%m%d') AS DATE) AS run_date FROM p)
SELECT job_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
  count(DISTINCT run_date)::BIGINT AS n_run_dates, count(DISTINCT keyword_ord)::BIGINT AS n_searches,
  count(*)::BIGINT AS n_listings
FROM r GROUP BY job_id"""

KEYWORD_OVERLAP = f"""
WITH p AS (SELECT DISTINCT keyword_ord, job_id FROM ({PAGE_POSTINGS})),
n AS (SELECT keyword_ord, count(*) AS n FROM p GROUP BY keyword_ord),
s AS (SELECT a.keyword_ord AS keyword_a, b.keyword_ord AS keyword_b, count(*)::BIGINT AS shared
      FROM p a JOIN p b ON a.job_id = b.job_id AND a.keyword_ord < b.keyword_ord GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.keyword_ord = keyword_a JOIN n nb ON nb.keyword_ord = keyword_b"""

# Landing order and rule of an ingest over all run attempts.
_LANDING = f"""
p AS ({PAGE_POSTINGS}),
firsts AS (
  SELECT job_id, run_id, keyword_ord, page FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY run_id, keyword_ord, page, pos) AS rn
    FROM p WHERE job_id NOT IN (SELECT job_id FROM raw_postings WHERE job_id IS NOT NULL)) WHERE rn = 1)"""

INGEST_COUNTS = f"""
WITH {_LANDING},
cut AS ({PAGE_CUTOFF}),
jobs AS (SELECT run_id, keyword_ord, page, count(*) AS n_jobs FROM p GROUP BY ALL),
landed AS (SELECT run_id, keyword_ord, page, count(*) AS n_landed FROM firsts GROUP BY ALL),
pages AS (
  SELECT c.run_id, c.keyword_ord, c.page, coalesce(j.n_jobs, 0) AS n_jobs, coalesce(l.n_landed, 0) AS n_landed
  FROM cut c LEFT JOIN jobs j USING (run_id, keyword_ord, page) LEFT JOIN landed l USING (run_id, keyword_ord, page))
SELECT run_id, keyword_ord, page, n_jobs::BIGINT AS n_jobs,
  sum(n_landed) OVER w::BIGINT AS inserted,
  (sum(n_jobs) OVER w - sum(n_landed) OVER w)::BIGINT AS skipped
FROM pages
WINDOW w AS (PARTITION BY run_id ORDER BY keyword_ord, page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

KEYWORD_YIELD = f"""
WITH {_LANDING},
seen AS (SELECT keyword_ord, count(*) AS seen, count(DISTINCT job_id) AS distinct_seen FROM p GROUP BY 1),
landed AS (SELECT keyword_ord, count(*) AS landed FROM firsts GROUP BY 1),
kw AS (SELECT keyword_ord, min(keyword) AS keyword FROM search_discovery GROUP BY 1),
used AS (SELECT DISTINCT keyword_ord FROM ({PAGE_CUTOFF}))
SELECT u.keyword_ord, kw.keyword, coalesce(seen, 0)::BIGINT AS seen,
  coalesce(distinct_seen, 0)::BIGINT AS distinct_seen, coalesce(landed, 0)::BIGINT AS landed,
  (coalesce(seen, 0) - coalesce(landed, 0))::BIGINT AS skipped
FROM used u LEFT JOIN kw USING (keyword_ord) LEFT JOIN seen USING (keyword_ord) LEFT JOIN landed USING (keyword_ord)"""

REQUEST_FAILURE_SUMMARY = """
WITH r AS (
  SELECT DISTINCT 'discovery' AS kind, request_id, run_id, status FROM search_discovery
  UNION ALL
  SELECT DISTINCT 'page' AS kind, request_id, run_id, status FROM result_pages),
c AS (SELECT run_id, kind, status, count(*)::BIGINT AS n_requests FROM r GROUP BY ALL)
SELECT run_id, kind, status, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY run_id, kind) AS share
FROM c"""

CHECK_ACCEPTED_LOCATIONS = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT location, count(*)::BIGINT AS n_records FROM stg
WHERE location IS NOT NULL AND location NOT IN ('Remote', 'Ashbury', 'Kelmford') GROUP BY location"""

REMOTE_SHARE_BY_DAY = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT posted_date, count(*)::BIGINT AS n_jobs,
  count(*) FILTER (WHERE coalesce(lower(trim(location, ' ')) = 'remote', false)
                      OR coalesce(contains(lower(title), 'remote'), false))::BIGINT AS n_remote,
  n_remote / n_jobs AS share
FROM stg WHERE posted_date IS NOT NULL GROUP BY posted_date"""

SALARY_ANOMALIES = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT job_id, 'zero' AS kind, salary_min, salary_max FROM stg WHERE salary_max = 0
UNION ALL SELECT job_id, 'inverted', salary_min, salary_max FROM stg WHERE salary_min > salary_max
UNION ALL SELECT job_id, 'day_rate', salary_min, salary_max FROM stg WHERE salary_max > 0 AND salary_max < 2000
UNION ALL SELECT job_id, 'missing', salary_min, salary_max FROM stg WHERE salary_max IS NULL"""

LOCATION_VARIANTS = f"""
WITH stg AS ({STAGED_POSTINGS}),
t AS (SELECT location, count(*)::BIGINT AS n_jobs, lower(trim(split_part(location, ',', 1), ' ')) AS place
      FROM stg WHERE location IS NOT NULL GROUP BY location),
v AS (SELECT place, count(*)::BIGINT AS n_variants FROM t GROUP BY place HAVING count(*) >= 2)
SELECT place, location, n_jobs, n_variants FROM t JOIN v USING (place)"""

TOP_EMPLOYERS_PER_LOCATION = f"""
WITH stg AS ({STAGED_POSTINGS}),
c AS (SELECT location, company_name, count(*)::BIGINT AS n_jobs FROM stg
      WHERE company_name IS NOT NULL GROUP BY location, company_name),
r AS (SELECT *, dense_rank() OVER (PARTITION BY location ORDER BY n_jobs DESC)::INTEGER AS rank FROM c)
SELECT location, company_name, n_jobs, rank FROM r WHERE rank <= 5"""

_SKILLED = f"""
stg AS ({STAGED_POSTINGS}), bridge AS ({JOB_SKILLS}),
js AS (SELECT s.*, t.skill_name FROM bridge b JOIN skill_terms t USING (skill_id) JOIN stg s USING (job_id))"""

TOP_SKILLS_PER_LOCATION = f"""
WITH {_SKILLED},
c AS (SELECT location, skill_name, count(*)::BIGINT AS job_count FROM js GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY job_count DESC, skill_name)::INTEGER AS position FROM c)
SELECT location, skill_name, job_count, position FROM r WHERE position <= 10"""

SALARY_BY_SKILL = f"""
WITH {_SKILLED}
SELECT skill_name, count(*)::BIGINT AS n_jobs, count(salary_max)::BIGINT AS n_salaried,
       avg(salary_max) AS avg_salary_max
FROM js GROUP BY skill_name"""

SKILL_DEMAND_WEEKLY = f"""
WITH {_SKILLED},
w AS (SELECT CAST(date_trunc('week', posted_date) AS DATE) AS week_start, count(*) AS n FROM stg
      WHERE posted_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(date_trunc('week', posted_date) AS DATE) AS week_start, skill_name, count(*)::BIGINT AS job_count
      FROM js WHERE posted_date IS NOT NULL GROUP BY 1, 2)
SELECT week_start, skill_name, job_count, job_count / n AS share FROM c JOIN w USING (week_start)"""

RAW_DUPLICATE_REPORT = """
WITH d AS (SELECT job_id, source, job_data, ingested_at, count(*) AS copies FROM raw_postings GROUP BY ALL)
SELECT job_id, sum(copies)::BIGINT AS n_rows, count(DISTINCT job_data)::BIGINT AS n_versions,
  count(DISTINCT source)::BIGINT AS n_sources, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at, (sum(copies) - count(*))::BIGINT AS exact_copies
FROM d GROUP BY job_id HAVING sum(copies) >= 2"""

LANDING_LATENCY = """
WITH r AS (
  SELECT source, CAST(CAST(ingested_at AS DATE) - CAST(try_strptime(json_extract_string(job_data, '$.date'), '%d/%m/%Y') AS DATE) AS INTEGER) AS latency_days
  FROM raw_postings WHERE ingested_at IS NOT NULL)
SELECT source, latency_days, count(*)::BIGINT AS n_rows FROM r WHERE latency_days IS NOT NULL GROUP BY ALL"""

DICTIONARY_LINT = """
SELECT skill_id, skill_name, 'short' AS reason, CAST(NULL AS BIGINT) AS other_id FROM skill_terms WHERE length(skill_name) < 3
UNION ALL SELECT skill_id, skill_name, 'upper_case', NULL FROM skill_terms WHERE skill_name <> lower(skill_name)
UNION ALL SELECT skill_id, skill_name, 'wildcard', NULL FROM skill_terms WHERE contains(skill_name, '_') OR contains(skill_name, '%')
UNION ALL SELECT a.skill_id, a.skill_name, 'nested', b.skill_id FROM skill_terms a JOIN skill_terms b
  ON a.skill_id <> b.skill_id AND contains(b.skill_name, a.skill_name)"""

RUN_QUALITY_TESTS = f"""
WITH stg AS ({STAGED_POSTINGS}), bridge AS ({JOB_SKILLS}), daily AS ({JOBS_PER_DAY})
SELECT 'not_null_title' AS check_name, job_id AS value, 1::BIGINT AS n_records FROM stg WHERE title IS NULL
UNION ALL SELECT 'unique_raw_job_id', CAST(job_id AS VARCHAR), count(*)::BIGINT FROM raw_postings
  WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
UNION ALL SELECT 'primary_key_jobs_per_day', strftime(posted_date, '%Y-%m-%d'), count(*)::BIGINT FROM daily
  GROUP BY posted_date HAVING posted_date IS NULL OR count(*) > 1
UNION ALL SELECT 'unique_job_skills', job_id || '/' || CAST(skill_id AS VARCHAR), count(*)::BIGINT FROM bridge
  GROUP BY job_id, skill_id HAVING count(*) > 1"""

def _staged_with_extras(order: str = "ingested_at DESC NULLS FIRST") -> str:
    return f"""
WITH {_RAW_FIELDS},
keyed AS (
  SELECT *, coalesce(CAST(TRY_CAST(jid AS BIGINT) AS VARCHAR), jid) AS job_id FROM raw_fields),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {order}, job_data) AS rn FROM keyed)
SELECT job_id, title, company_name, location,
  CAST(NULLIF(smax, '') AS DOUBLE) AS salary_max,
  CAST(strptime(dtext, '%d/%m/%Y') AS DATE) AS posted_date,
  CAST(try_strptime(etext, '%d/%m/%Y') AS DATE) AS expiration_date,
  TRY_CAST(json_extract_string(job_data, '$.employerId') AS BIGINT) AS employer_id
FROM ranked WHERE rn = 1"""


OPEN_POSTINGS_ON_DATE = f"""
WITH k AS ({_staged_with_extras()})
SELECT location, count(*)::BIGINT AS n_open FROM k
WHERE posted_date <= DATE '2025-06-29' AND expiration_date >= DATE '2025-06-29'
GROUP BY location"""

EMPLOYER_POSTING_COUNTS = f"""
WITH k AS ({_staged_with_extras()})
SELECT employer_id, count(*)::BIGINT AS n_jobs, count(DISTINCT company_name)::BIGINT AS n_names,
  avg(salary_max) AS avg_salary_max, min(posted_date) AS first_posted, max(posted_date) AS last_posted
FROM k GROUP BY employer_id"""

SKILL_DEMAND_BY_SEARCH = f"""
WITH {_SKILLED},
listed AS (SELECT DISTINCT keyword_ord, CAST(job_id AS VARCHAR) AS job_id FROM ({PAGE_POSTINGS}))
SELECT l.keyword_ord, js.skill_name, count(*)::BIGINT AS job_count
FROM js JOIN listed l USING (job_id) GROUP BY ALL"""

EXPIRED_LISTINGS = f"""
WITH cut AS ({PAGE_CUTOFF}),
bodies AS (SELECT DISTINCT ON (request_id) request_id, CASE WHEN status = 200 THEN body END AS body FROM result_pages),
e AS (
  SELECT c.run_id, unnest(CAST(json_extract(b.body, '$.results') AS JSON[])) AS el
  FROM cut c JOIN bodies b USING (request_id)),
r AS (
  SELECT TRY_CAST(json_extract_string(el, '$.jobId') AS BIGINT) AS job_id,
    CAST(strptime(CAST(run_id AS VARCHAR)[1:8], '%Y%m%d') AS DATE) AS run_date,
    CAST(try_strptime(json_extract_string(el, '$.expirationDate'), '%d/%m/%Y') AS DATE) AS exp
  FROM e)
SELECT job_id, run_date, max(CAST(run_date - exp AS INTEGER)) AS days_past
FROM r WHERE exp IS NOT NULL AND run_date > exp GROUP BY ALL"""

SEARCH_TOTAL_DRIFT = """
WITH ok AS (
  SELECT run_id, keyword_ord, CAST(json_extract(body, '$.totalResults') AS BIGINT) AS total
  FROM search_discovery WHERE status = 200),
plan AS (SELECT run_id, keyword_ord, unnest(range(1, CAST(ceil(total / 100.0) AS BIGINT) + 1)) AS page
         FROM ok WHERE total > 0),
good AS (SELECT DISTINCT ON (request_id) request_id, run_id, keyword_ord, page, body
         FROM result_pages WHERE status = 200),
planned AS (SELECT run_id, keyword_ord, count(*) AS n FROM plan GROUP BY ALL),
covered AS (SELECT run_id, keyword_ord, count(DISTINCT page) AS n FROM good SEMI JOIN plan USING (run_id, keyword_ord, page) GROUP BY ALL),
delivered AS (SELECT run_id, keyword_ord, sum(coalesce(json_array_length(body, '$.results'), 0)) AS n FROM good GROUP BY ALL)
SELECT o.run_id, o.keyword_ord, o.total, coalesce(d.n, 0)::BIGINT AS delivered,
  (coalesce(d.n, 0) - o.total)::BIGINT AS drift
FROM ok o LEFT JOIN planned p USING (run_id, keyword_ord) LEFT JOIN covered c USING (run_id, keyword_ord)
  LEFT JOIN delivered d USING (run_id, keyword_ord)
WHERE coalesce(p.n, 0) = coalesce(c.n, 0) AND coalesce(d.n, 0) <> o.total"""

PAGE_COVERAGE_REPORT = f"""
WITH plan AS ({PAGE_PLAN}),
planned AS (SELECT run_id, keyword_ord, count(*) AS n FROM plan GROUP BY ALL),
idx AS (SELECT DISTINCT request_id, run_id, keyword_ord, page, status FROM result_pages),
cap AS (SELECT run_id, keyword_ord, page, max(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS f
        FROM idx SEMI JOIN plan USING (run_id, keyword_ord, page) GROUP BY ALL),
capc AS (SELECT run_id, keyword_ord, count(*) AS captured, sum(f) AS failed FROM cap GROUP BY ALL),
cut AS ({PAGE_CUTOFF}),
bodies AS (SELECT DISTINCT ON (request_id) request_id, CASE WHEN status = 200 THEN body END AS body FROM result_pages),
used AS (SELECT c.run_id, c.keyword_ord, count(*) AS used,
           sum(coalesce(json_array_length(b.body, '$.results'), 0)) AS postings
         FROM cut c JOIN bodies b USING (request_id) GROUP BY ALL)
SELECT d.run_id, d.keyword_ord, d.status AS discovery_status,
  CAST(coalesce(p.n, 0) AS INTEGER) AS planned, CAST(coalesce(c.captured, 0) AS INTEGER) AS captured,
  CAST(coalesce(c.failed, 0) AS INTEGER) AS failed,
  CAST(coalesce(p.n, 0) - coalesce(c.captured, 0) AS INTEGER) AS missing,
  CAST(coalesce(u.used, 0) AS INTEGER) AS used, coalesce(u.postings, 0)::BIGINT AS postings
FROM search_discovery d LEFT JOIN planned p USING (run_id, keyword_ord) LEFT JOIN capc c USING (run_id, keyword_ord)
  LEFT JOIN used u USING (run_id, keyword_ord)"""

PAYLOAD_KEY_PROFILE = """
WITH k AS (SELECT unnest(json_keys(job_data)) AS key_name, job_data FROM raw_postings),
t AS (SELECT key_name, json_type(job_data, '$."' || key_name || '"') AS t FROM k)
SELECT key_name, count(*)::BIGINT AS n_present,
  count(*) FILTER (WHERE t = 'NULL')::BIGINT AS n_null,
  count(*) FILTER (WHERE t = 'VARCHAR')::BIGINT AS n_string,
  count(*) FILTER (WHERE t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))::BIGINT AS n_number,
  count(*) FILTER (WHERE t IN ('OBJECT', 'ARRAY', 'BOOLEAN'))::BIGINT AS n_other
FROM t GROUP BY key_name"""

SKILL_COOCCURRENCE = f"""
WITH {_SKILLED},
n AS (SELECT count(*) AS n FROM stg),
per AS (SELECT skill_name, count(*) AS c FROM js GROUP BY 1),
pairs AS (SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*)::BIGINT AS n_jobs
          FROM js a JOIN js b ON a.job_id = b.job_id AND a.skill_name < b.skill_name GROUP BY 1, 2)
SELECT skill_a, skill_b, n_jobs, n_jobs * (SELECT n FROM n) / (pa.c * pb.c) AS lift
FROM pairs JOIN per pa ON pa.skill_name = skill_a JOIN per pb ON pb.skill_name = skill_b"""

RETYPE_STAGED_KEY = f"""
WITH stg AS ({STAGED_POSTINGS})
SELECT CAST(job_id AS BIGINT) AS job_id, title, company_name, location, salary_min, salary_max,
       description, posted_date, job_url, source
FROM stg"""

QUARANTINE_BAD_POSTINGS = """
WITH r AS (
  SELECT job_id, ingested_at, job_data,
    json_valid(job_data) AND json_type(job_data) = 'OBJECT' AS is_object,
    json_extract_string(job_data, '$.jobId') AS jid,
    json_extract_string(job_data, '$.minimumSalary') AS smin,
    json_extract_string(job_data, '$.maximumSalary') AS smax,
    json_extract_string(job_data, '$.date') AS dtext,
    json_extract_string(job_data, '$.expirationDate') AS etext
  FROM raw_postings),
c AS (
  SELECT *, CASE
    WHEN NOT is_object THEN 'not_json'
    WHEN jid IS NULL OR NOT regexp_full_match(jid, '-?[0-9]+') OR TRY_CAST(jid AS BIGINT) IS NULL THEN 'no_job_id'
    WHEN TRY_CAST(jid AS BIGINT) <> job_id THEN 'key_mismatch'
    WHEN (smin IS NOT NULL AND smin <> '' AND TRY_CAST(smin AS DOUBLE) IS NULL)
      OR (smax IS NOT NULL AND smax <> '' AND TRY_CAST(smax AS DOUBLE) IS NULL) THEN 'bad_salary'
    WHEN (dtext IS NOT NULL AND try_strptime(dtext, '%d/%m/%Y') IS NULL)
      OR (etext IS NOT NULL AND try_strptime(etext, '%d/%m/%Y') IS NULL) THEN 'bad_date'
  END AS reason FROM r)
SELECT job_id, ingested_at, job_data, reason FROM c WHERE reason IS NOT NULL"""


def _legacy_pass(where: str) -> str:
    return f"""
SELECT job_id, title, company_name, location,
  CAST(round_even(CAST(NULLIF(smin, '') AS DOUBLE), 0) AS INTEGER) AS salary_min,
  CAST(round_even(CAST(NULLIF(smax, '') AS DOUBLE), 0) AS INTEGER) AS salary_max,
  description, CAST(strptime(dtext, '%d/%m/%Y') AS DATE) AS posted_date,
  CAST(strptime(etext, '%d/%m/%Y') AS DATE) AS expiration_date, job_url
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingested_at DESC NULLS FIRST, job_data) AS rn
  FROM (SELECT *, coalesce(CAST(TRY_CAST(jid AS BIGINT) AS VARCHAR), jid) AS job_id FROM raw_fields {where}))
WHERE rn = 1"""


LEGACY_STAGING_APPEND = f"""
WITH {_RAW_FIELDS},
first_pass AS ({_legacy_pass("WHERE ingested_at < TIMESTAMP '2025-04-01 00:00:00'")}),
second_pass AS ({_legacy_pass("")})
SELECT * FROM first_pass
UNION ALL
SELECT * FROM second_pass WHERE job_id NOT IN (SELECT job_id FROM first_pass)"""

LEGACY_JOB_SKILLS_APPEND = f"""
WITH legacy AS ({LEGACY_STAGING_APPEND})
SELECT DISTINCT s.job_id, t.skill_id
FROM legacy s JOIN skill_terms t
  ON length(t.skill_name) >= 3
 AND lower(coalesce(s.title, '') || ' ' || coalesce(s.description, '')) LIKE '%' || t.skill_name || '%'"""

LEGACY_SALARY_BY_LOCATION = f"""
WITH legacy AS ({LEGACY_STAGING_APPEND}),
g AS (SELECT location, sum(salary_max) AS s, count(salary_max) AS n FROM legacy GROUP BY location)
SELECT location, CAST(CASE WHEN n = 0 THEN NULL
                           WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                           ELSE -((-2 * s + n) // (2 * n)) END AS INTEGER) AS avg_salary
FROM g"""

LEGACY_SKILL_DEMAND = f"""
WITH legacy AS ({LEGACY_STAGING_APPEND}), bridge AS ({LEGACY_JOB_SKILLS_APPEND})
SELECT t.skill_name, CAST(count(*) AS INTEGER) AS job_count
FROM bridge b JOIN skill_terms t USING (skill_id) SEMI JOIN legacy l ON l.job_id = b.job_id
GROUP BY t.skill_name"""

STREAM_REQUEST_FAILURES = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, requested_at, status FROM result_pages)
SELECT time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, count(*)::BIGINT AS n_requests,
  count(*) FILTER (WHERE status <> 200)::BIGINT AS n_failed
FROM r GROUP BY 1"""

STAGING_UPSERT = f"""
WITH stg AS ({STAGED_POSTINGS}),
cut AS ({PAGE_CUTOFF}),
pages AS (SELECT DISTINCT ON (request_id) request_id, requested_at,
            CASE WHEN status = 200 THEN body END AS body FROM result_pages),
e AS (SELECT p.requested_at, unnest(CAST(json_extract(p.body, '$.results') AS JSON[])) AS el
      FROM cut c JOIN pages p USING (request_id)),
f AS (SELECT requested_at, CAST(el AS VARCHAR) AS job_data,
        json_extract_string(el, '$.jobId') AS jid,
        json_extract_string(el, '$.jobTitle') AS title,
        json_extract_string(el, '$.employerName') AS company_name,
        json_extract_string(el, '$.locationName') AS location,
        json_extract_string(el, '$.minimumSalary') AS smin,
        json_extract_string(el, '$.maximumSalary') AS smax,
        json_extract_string(el, '$.jobDescription') AS description,
        json_extract_string(el, '$.date') AS dtext,
        json_extract_string(el, '$.jobUrl') AS job_url FROM e),
inc AS (
  SELECT * FROM (
    SELECT coalesce(CAST(TRY_CAST(jid AS BIGINT) AS VARCHAR), jid) AS job_id, title, company_name, location,
      CAST(NULLIF(smin, '') AS DOUBLE) AS salary_min, CAST(NULLIF(smax, '') AS DOUBLE) AS salary_max,
      description, CAST(strptime(dtext, '%d/%m/%Y') AS DATE) AS posted_date, job_url,
      'jobboard_api' AS source,
      row_number() OVER (PARTITION BY coalesce(CAST(TRY_CAST(jid AS BIGINT) AS VARCHAR), jid)
                         ORDER BY requested_at DESC NULLS LAST, job_data) AS rn
    FROM f) WHERE rn = 1)
SELECT job_id, title, company_name, location, salary_min, salary_max, description, posted_date, job_url, source
FROM stg ANTI JOIN inc USING (job_id)
UNION ALL
SELECT job_id, title, company_name, location, salary_min, salary_max, description, posted_date, job_url, source
FROM inc"""

EMPLOYER_IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(job_data, '$.employerId') AS BIGINT) AS employer_id,
         lower(trim(json_extract_string(job_data, '$.employerName'), ' ')) AS name_key
  FROM raw_postings),
p AS (SELECT * FROM pairs WHERE employer_id IS NOT NULL AND name_key IS NOT NULL),
edges AS (SELECT DISTINCT a.employer_id AS src, b.employer_id AS dst FROM p a JOIN p b USING (name_key)),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
g AS (SELECT src AS employer_id, min(dst) AS group_id FROM reach GROUP BY src),
sizes AS (SELECT group_id, count(*)::BIGINT AS n_ids FROM g GROUP BY group_id),
names AS (SELECT g.group_id, count(DISTINCT p.name_key)::BIGINT AS n_name_keys FROM p JOIN g USING (employer_id) GROUP BY 1)
SELECT employer_id, group_id, n_ids, n_name_keys FROM g JOIN sizes USING (group_id) JOIN names USING (group_id)"""

SKILL_GRAPH_COMPONENTS = f"""
WITH RECURSIVE pairs AS (
  SELECT skill_a, skill_b FROM ({SKILL_COOCCURRENCE}) WHERE n_jobs >= 20),
nodes AS (SELECT DISTINCT skill_name FROM ({SKILL_DEMAND})),
edges AS (SELECT skill_a AS src, skill_b AS dst FROM pairs UNION SELECT skill_b, skill_a FROM pairs
          UNION SELECT skill_name, skill_name FROM nodes),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
c AS (SELECT src AS skill_name, min(dst) AS component FROM reach GROUP BY src)
SELECT skill_name, component, count(*) OVER (PARTITION BY component)::BIGINT AS component_size FROM c"""

_PLACE = r"lower(regexp_replace(split_part(location, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"

DASHBOARD_CUBE = f"""
WITH {_RAW_FIELDS},
stg AS ({STAGED_POSTINGS}),
kept AS (SELECT DISTINCT ON (job_id) coalesce(CAST(TRY_CAST(jid AS BIGINT) AS VARCHAR), jid) AS job_id,
           TRY_CAST(json_extract_string(job_data, '$.employerId') AS BIGINT) AS employer_id
         FROM raw_fields ORDER BY job_id, ingested_at DESC NULLS FIRST, job_data),
facts AS (SELECT s.job_id, date_trunc('month', posted_date)::DATE AS month, {_PLACE} AS place, employer_id,
            CASE WHEN salary_max >= 2000 THEN salary_max END AS salary
          FROM stg s JOIN kept k ON s.job_id IS NOT DISTINCT FROM k.job_id),
named AS (SELECT DISTINCT b.job_id, t.skill_name FROM ({JOB_SKILLS}) b JOIN skill_terms t USING (skill_id))
SELECT grouping(month) = 0 AS by_month, grouping(place) = 0 AS by_place, false AS by_skill, month, place,
       NULL::VARCHAR AS skill_name, count(*) AS n_jobs, count(DISTINCT employer_id) AS n_employers, avg(salary) AS avg_salary
FROM facts GROUP BY CUBE (month, place)
UNION ALL
SELECT grouping(month) = 0, grouping(place) = 0, true, month, place, skill_name, count(*), count(DISTINCT employer_id),
       avg(salary)
FROM facts f JOIN named n ON f.job_id IS NOT DISTINCT FROM n.job_id
GROUP BY GROUPING SETS ((month, place, skill_name), (month, skill_name), (place, skill_name), (skill_name))"""

WITHDRAW_RUN = f"""
WITH {_LANDING},
others AS (
  SELECT job_id, min_by(run_id, (run_id, keyword_ord, page, pos)) AS new_run_id FROM p
  WHERE run_id <> (SELECT min(run_id) FROM search_discovery) GROUP BY job_id)
SELECT job_id, new_run_id FROM firsts LEFT JOIN others USING (job_id)
WHERE run_id = (SELECT min(run_id) FROM search_discovery)"""

_BOTH_STORES = "FROM (SELECT * FROM raw_postings UNION ALL SELECT * FROM agency_feed)"

EMPLOYER_NAME_TYPOS = f"""
WITH stg AS ({STAGED_POSTINGS.replace("FROM raw_postings", _BOTH_STORES)}),
names AS (SELECT lower(regexp_replace(company_name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS name, count(*) AS n
          FROM stg GROUP BY 1 HAVING name <> '')
SELECT a.name, b.name, a.n, b.n FROM names a JOIN names b ON a.name < b.name AND levenshtein(a.name, b.name) = 1"""

_LISTED = f"""
pages AS (SELECT DISTINCT ON (request_id) request_id, requested_at,
            CASE WHEN status = 200 THEN body END AS body FROM result_pages),
els AS (SELECT c.run_id, c.keyword_ord, c.page, g.requested_at, CAST(json_extract(g.body, '$.results') AS JSON[]) AS a
        FROM ({PAGE_CUTOFF}) c JOIN pages g USING (request_id)),
listed AS (SELECT run_id, keyword_ord, page, requested_at, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS el
           FROM els WHERE a IS NOT NULL)"""


def _versioned_fields(json: str) -> str:
    text = ", ".join(f"json_extract_string({json}, '$.{key}')" for key in
                     ("jobTitle", "employerName", "locationName", "jobDescription", "jobUrl"))
    numbers = ", ".join(f"CAST(NULLIF(json_extract_string({json}, '$.{key}'), '') AS DOUBLE)" for key in
                        ("minimumSalary", "maximumSalary"))
    return f"md5(CAST(row({text}, {numbers}, strptime(json_extract_string({json}, '$.date'), '%d/%m/%Y')) AS VARCHAR))"


LISTING_VERSION_AS_OF = f"""
WITH {_LISTED},
l AS (SELECT * EXCLUDE el, CAST(json_extract_string(el, '$.jobId') AS BIGINT) AS job_id, CAST(el AS VARCHAR) AS job_data,
        {_versioned_fields('el')} AS fields FROM listed),
obs AS (
  SELECT CAST(json_extract_string(job_data, '$.jobId') AS BIGINT) AS job_id, ingested_at AS seen_at, job_data,
    {_versioned_fields('job_data')} AS fields
  FROM raw_postings WHERE ingested_at IS NOT NULL
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (job_id) job_id, requested_at, job_data, fields FROM l
    WHERE job_id NOT IN (SELECT job_id FROM raw_postings) ORDER BY job_id, run_id, keyword_ord, page, pos)),
marked AS (SELECT *, fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY job_id ORDER BY seen_at, job_data) AS starts FROM obs),
versions AS (SELECT job_id, seen_at, fields, row_number() OVER (PARTITION BY job_id ORDER BY seen_at, job_data) AS no
             FROM marked WHERE starts),
current AS (SELECT run_id, keyword_ord, page, pos, l.job_id, max(no) AS no, max_by(v.fields, no) <> any_value(l.fields) AS differs
            FROM l LEFT JOIN versions v ON v.job_id = l.job_id AND v.seen_at < l.requested_at GROUP BY ALL)
SELECT run_id, keyword_ord, page, pos, job_id, no, differs FROM current"""

SEARCH_RELEVANCE = f"""
WITH {_LISTED},
docs AS (
  SELECT DISTINCT ON (id) CAST(json_extract_string(el, '$.jobId') AS BIGINT) AS id, regexp_extract_all(lower(
      coalesce(json_extract_string(el, '$.jobTitle'), '') || ' ' || coalesce(json_extract_string(el, '$.locationName'), '')
      || ' ' || coalesce(json_extract_string(el, '$.jobDescription'), '')), '[\\p{{L}}\\p{{N}}]+') AS words
  FROM listed ORDER BY id, requested_at DESC NULLS LAST, CAST(el AS VARCHAR)),
wanted AS (SELECT DISTINCT keyword_ord, unnest(regexp_extract_all(lower(keyword), '[\\p{{L}}\\p{{N}}]+')) AS word
           FROM search_discovery),
f AS (SELECT id, len(words) AS length, w.word, len(list_filter(words, lambda x: x = w.word)) AS f
      FROM docs, (SELECT DISTINCT word FROM wanted) w WHERE list_contains(words, w.word)),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
size AS (SELECT count(*) AS all_docs, avg(len(words)) AS mean FROM docs),
scored AS (SELECT id, word, ln(1 + (all_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS score
           FROM f JOIN n USING (word), size),
searches AS (SELECT DISTINCT keyword_ord FROM listed),
pairs AS (SELECT DISTINCT keyword_ord, CAST(json_extract_string(el, '$.jobId') AS BIGINT) AS id FROM listed),
totals AS (
  SELECT s.keyword_ord, d.id, coalesce(sum(score), 0) AS score, count(score) AS found, count(w.word) AS words,
    (s.keyword_ord, d.id) IN (SELECT (keyword_ord, id) FROM pairs) AS is_listed
  FROM searches s CROSS JOIN docs d LEFT JOIN wanted w USING (keyword_ord)
    LEFT JOIN scored c ON c.id = d.id AND c.word = w.word GROUP BY ALL)
SELECT keyword_ord, count(*) FILTER (is_listed), count(*) FILTER (is_listed AND found = words),
       avg(score) FILTER (is_listed), avg(score) FILTER (NOT is_listed)
FROM totals GROUP BY keyword_ord"""

# Name of each job with a statement here, mapped to its SQL.
BY_JOB = {
    "build_staging_jobs": STAGED_POSTINGS,
    "first_wins_staging": FIRST_WINS_STAGED_POSTINGS,
    "lenient_staging": LENIENT_STAGED_POSTINGS,
    "build_job_skills": JOB_SKILLS,
    "skill_demand": SKILL_DEMAND,
    "skill_demand_ranked": SKILL_DEMAND_RANKED,
    "salary_by_location": SALARY_BY_LOCATION,
    "salary_by_location_first_wins": SALARY_BY_LOCATION_FIRST_WINS,
    "jobs_per_day": JOBS_PER_DAY,
    "jobs_per_day_rolling_7d": JOBS_PER_DAY_ROLLING_7D,
    "posting_fields": POSTING_FIELDS,
    "page_plan": PAGE_PLAN,
    "page_cutoff": PAGE_CUTOFF,
    "listing_lifetime": LISTING_LIFETIME,
    "keyword_overlap": KEYWORD_OVERLAP,
    "ingest_counts": INGEST_COUNTS,
    "keyword_yield": KEYWORD_YIELD,
    "request_failure_summary": REQUEST_FAILURE_SUMMARY,
    "check_accepted_locations": CHECK_ACCEPTED_LOCATIONS,
    "remote_share_by_day": REMOTE_SHARE_BY_DAY,
    "salary_anomalies": SALARY_ANOMALIES,
    "location_variants": LOCATION_VARIANTS,
    "top_employers_per_location": TOP_EMPLOYERS_PER_LOCATION,
    "top_skills_per_location": TOP_SKILLS_PER_LOCATION,
    "salary_by_skill": SALARY_BY_SKILL,
    "skill_demand_weekly": SKILL_DEMAND_WEEKLY,
    "raw_duplicate_report": RAW_DUPLICATE_REPORT,
    "landing_latency": LANDING_LATENCY,
    "dictionary_lint": DICTIONARY_LINT,
    "run_quality_tests": RUN_QUALITY_TESTS,
    "open_postings_on_date": OPEN_POSTINGS_ON_DATE,
    "employer_posting_counts": EMPLOYER_POSTING_COUNTS,
    "skill_demand_by_search": SKILL_DEMAND_BY_SEARCH,
    "expired_listings": EXPIRED_LISTINGS,
    "search_total_drift": SEARCH_TOTAL_DRIFT,
    "page_coverage_report": PAGE_COVERAGE_REPORT,
    "payload_key_profile": PAYLOAD_KEY_PROFILE,
    "skill_cooccurrence": SKILL_COOCCURRENCE,
    "retype_staged_key": RETYPE_STAGED_KEY,
    "quarantine_bad_postings": QUARANTINE_BAD_POSTINGS,
    "legacy_staging_append": LEGACY_STAGING_APPEND,
    "legacy_job_skills_append": LEGACY_JOB_SKILLS_APPEND,
    "legacy_salary_by_location": LEGACY_SALARY_BY_LOCATION,
    "legacy_skill_demand": LEGACY_SKILL_DEMAND,
    "stream_jobs_per_day": JOBS_PER_DAY,
    "stream_skill_demand": SKILL_DEMAND,
    "stream_request_failures": STREAM_REQUEST_FAILURES,
    "staging_upsert": STAGING_UPSERT,
    "employer_identity_groups": EMPLOYER_IDENTITY_GROUPS,
    "skill_graph_components": SKILL_GRAPH_COMPONENTS,
    "dashboard_cube": DASHBOARD_CUBE,
    "withdraw_run": WITHDRAW_RUN,
    "employer_name_typos": EMPLOYER_NAME_TYPOS,
    "listing_version_as_of": LISTING_VERSION_AS_OF,
    "search_relevance": SEARCH_RELEVANCE,
}
