"""Reports over the staged postings, the skill bridge, the raw store and the
captured search traffic.

Each function takes DataFrames and returns a DataFrame. Groupings run as
partial then final aggregates; rankings per group use window functions
that Catalyst limits per map task before the shuffle; pairs are built per
distinct combination, never per row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.payload import (monday_of, parse_day_first, payload, run_date, search_text,
                                       unreadable_date, unreadable_salary)
from jobmart.operators.similarity import words
from jobmart.plans.staging import payload_rows
from jobmart.session import shared_root


# ---------------------------------------------------------------- raw store

def posting_fields(raw: DataFrame) -> DataFrame:
    """Every raw row with its payload fields as text, repeats kept."""
    p = F.col("p")
    return payload_rows(raw).select(
        "job_id", "source", "ingested_at",
        p.getField("jobId").alias("payload_job_id"),
        p.getField("jobTitle").alias("title"),
        p.getField("employerName").alias("company_name"),
        p.getField("locationName").alias("location"),
        p.getField("minimumSalary").alias("salary_min_text"),
        p.getField("maximumSalary").alias("salary_max_text"),
        p.getField("jobDescription").alias("description"),
        p.getField("date").alias("date_text"),
        p.getField("expirationDate").alias("expiration_text"),
        p.getField("jobUrl").alias("job_url"),
    )


def raw_duplicate_report(raw: DataFrame) -> DataFrame:
    """Posting ids stored more than once and how their copies differ.

    Versions and exact copies are told apart by a SHA-256 of the payload
    text, so only fixed-size digests cross the shuffle, never the payloads.
    """
    rows = raw.select("job_id", "source", "ingested_at",
                      F.unhex(F.sha2("job_data", 256)).alias("digest"))
    distinct_rows = (rows.groupBy("job_id", "source", "digest", "ingested_at")
                         .agg(F.count(F.lit(1)).alias("copies")))
    per_id = distinct_rows.groupBy("job_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.countDistinct("digest").alias("n_versions"),
        F.countDistinct("source").alias("n_sources"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return (per_id.where(F.col("n_rows") >= 2)
                  .select("job_id", F.col("n_rows").cast("long"), "n_versions", "n_sources",
                          "first_ingested_at", "last_ingested_at",
                          (F.col("n_rows") - F.col("__distinct_rows")).cast("long").alias("exact_copies")))


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Top-level payload keys: how often present, null, string, number, other."""
    entries = raw.select(F.explode(F.from_json("job_data", "map<string, variant>")).alias("key_name", "value"))
    kind = F.expr("schema_of_variant(value)")
    is_null = F.expr("is_variant_null(value)")
    is_string = kind == F.lit("STRING")
    is_number = (kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
                 | kind.startswith("DECIMAL"))
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(is_null).alias("n_null"),
        F.count_if(~is_null & is_string).alias("n_string"),
        F.count_if(~is_null & is_number).alias("n_number"),
        F.count_if(~is_null & ~is_string & ~is_number).alias("n_other"))


def landing_latency(raw: DataFrame) -> DataFrame:
    """Days from a posting's date to the day it landed, per source."""
    posted = parse_day_first(F.get_json_object("job_data", "$.date"), strict=False)
    rows = raw.where(F.col("ingested_at").isNotNull()).select(
        "source", F.datediff(F.to_date("ingested_at"), posted).alias("latency_days"))
    return (rows.where(F.col("latency_days").isNotNull())
                .groupBy("source", "latency_days")
                .agg(F.count(F.lit(1)).alias("n_rows")))


QUARANTINE_REASONS = ("not_json", "no_job_id", "key_mismatch", "bad_salary", "bad_date")


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows strict staging would reject, with the first broken rule."""
    p = F.col("p")
    rows = raw.select("job_id", "ingested_at", "job_data",
                      F.json_object_keys("job_data").alias("__keys"),
                      payload("job_data").alias("p"))
    key_text = p.getField("jobId")
    key_ok = key_text.rlike("^-?[0-9]+$") & key_text.try_cast("bigint").isNotNull()

    bad_salary = lambda name: unreadable_salary(p.getField(name))
    bad_date = lambda name: unreadable_date(p.getField(name))
    reason = (F.when(F.col("__keys").isNull(), "not_json")
               .when(~key_ok | key_text.isNull(), "no_job_id")
               .when(key_text.try_cast("bigint") != F.col("job_id"), "key_mismatch")
               .when(bad_salary("minimumSalary") | bad_salary("maximumSalary"), "bad_salary")
               .when(bad_date("date") | bad_date("expirationDate"), "bad_date"))
    return (rows.select("job_id", "ingested_at", "job_data", reason.alias("reason"))
                .where(F.col("reason").isNotNull()))


def employer_posting_counts(kept: DataFrame) -> DataFrame:
    """Postings and pay per payload employer id of the kept raw rows."""
    return kept.groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.countDistinct("company_name").alias("n_names"),
        F.avg("salary_max").alias("avg_salary_max"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"))


# ---------------------------------------------------------------- staged postings

def check_accepted_values(jobs: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-null values outside the accepted list, with their counts."""
    c = F.col(column)
    return (jobs.where(c.isNotNull() & ~c.isin(list(accepted)))
                .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def remote_share_by_day(jobs: DataFrame) -> DataFrame:
    """Share of each day's postings that are remote (location or title)."""
    remote = ((F.lower(F.trim("location")) == "remote")
              | F.coalesce(F.lower("title").contains("remote"), F.lit(False)))
    out = (jobs.where(F.col("posted_date").isNotNull())
               .groupBy("posted_date")
               .agg(F.count(F.lit(1)).alias("n_jobs"),
                    F.count_if(F.coalesce(remote, F.lit(False))).alias("n_remote")))
    return out.withColumn("share", F.col("n_remote") / F.col("n_jobs"))


def salary_anomalies(jobs: DataFrame) -> DataFrame:
    """Postings whose salary looks wrong: zero, inverted, day rate, missing."""
    kinds = F.array(
        F.when(F.col("salary_max") == 0, F.lit("zero")),
        F.when(F.col("salary_min") > F.col("salary_max"), F.lit("inverted")),
        F.when((F.col("salary_max") > 0) & (F.col("salary_max") < 2000), F.lit("day_rate")),
        F.when(F.col("salary_max").isNull(), F.lit("missing")))
    return (jobs.select("job_id", F.explode(kinds).alias("kind"), "salary_min", "salary_max")
                .where(F.col("kind").isNotNull()))


def location_variants(jobs: DataFrame) -> DataFrame:
    """Location texts that name the same place, for places with 2+ texts."""
    per_text = (jobs.where(F.col("location").isNotNull())
                    .groupBy("location").agg(F.count(F.lit(1)).alias("n_jobs"))
                    .withColumn("place", F.lower(F.trim(F.split("location", ",", 2).getItem(0)))))
    variants = per_text.groupBy("place").agg(F.count(F.lit(1)).alias("n_variants"))
    return (per_text.join(variants.where(F.col("n_variants") >= 2), "place")
                    .select("place", "location", "n_jobs", "n_variants"))


def top_employers_per_location(jobs: DataFrame, top: int = 5) -> DataFrame:
    """Employers per location by postings, dense-ranked, ranks 1..top."""
    counts = (jobs.where(F.col("company_name").isNotNull())
                  .groupBy("location", "company_name").agg(F.count(F.lit(1)).alias("n_jobs")))
    w = Window.partitionBy("location").orderBy(F.col("n_jobs").desc())
    return (counts.withColumn("rank", F.dense_rank().over(w))
                  .where(F.col("rank") <= top)
                  .select("location", "company_name", "n_jobs", F.col("rank").cast("int")))


def jobs_with_skills(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """Staged postings joined to the names of the skills they mention."""
    names = terms.select("skill_id", "skill_name")
    return (bridge.where(F.col("job_id").isNotNull())
                  .join(names, "skill_id")
                  .join(jobs, "job_id"))


def top_skills_per_location(jobs: DataFrame, bridge: DataFrame, terms: DataFrame, top: int = 10) -> DataFrame:
    counts = (jobs_with_skills(jobs.select("job_id", "location"), bridge, terms)
              .groupBy("location", "skill_name").agg(F.count(F.lit(1)).alias("job_count")))
    w = Window.partitionBy("location").orderBy(F.col("job_count").desc(), F.col("skill_name").asc())
    return (counts.withColumn("position", F.row_number().over(w))
                  .where(F.col("position") <= top)
                  .select("location", "skill_name", "job_count", F.col("position").cast("int")))


def salary_by_skill(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    return (jobs_with_skills(jobs.select("job_id", "salary_max"), bridge, terms)
            .groupBy("skill_name")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.count("salary_max").alias("n_salaried"),
                 F.avg("salary_max").alias("avg_salary_max")))


def skill_demand_weekly(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    dated = jobs.where(F.col("posted_date").isNotNull()).select(
        "job_id", monday_of("posted_date").alias("week_start"))
    weekly = dated.groupBy("week_start").agg(F.count(F.lit(1)).alias("__week_jobs"))
    counts = (jobs_with_skills(dated, bridge, terms)
              .groupBy("week_start", "skill_name").agg(F.count(F.lit(1)).alias("job_count")))
    return (counts.join(weekly, "week_start")
                  .select("week_start", "skill_name", "job_count",
                          (F.col("job_count") / F.col("__week_jobs")).alias("share")))


def skill_demand_by_search(jobs: DataFrame, bridge: DataFrame, terms: DataFrame,
                           postings: DataFrame) -> DataFrame:
    """Skill demand per search, over staged postings the search listed."""
    listed = postings.select("keyword_ord", F.col("job_id").cast("string").alias("job_id")).distinct()
    staged = jobs_with_skills(jobs.select("job_id"), bridge, terms)
    return (staged.join(listed, "job_id")
                  .groupBy("keyword_ord", "skill_name")
                  .agg(F.count(F.lit(1)).alias("job_count")))


def skill_pairs(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """(skill_a, skill_b, n_jobs) for skills mentioned together.

    Postings are first grouped by their exact set of skill names; pairs are
    then formed once per distinct set and weighted by its posting count, so
    the pair expansion grows with the number of distinct skill sets, not
    with the number of postings. A set is bounded by the dictionary size.
    """
    per_job = (jobs_with_skills(jobs.select("job_id"), bridge, terms)
               .groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills")))
    sets = per_job.groupBy("skills").agg(F.count(F.lit(1)).alias("weight"))
    pairs = sets.select(
        "weight",
        F.explode(F.flatten(F.transform(
            "skills",
            lambda a, i: F.transform(F.slice("skills", i + 2, F.size("skills")),
                                     lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))))))
         .alias("pair"))
    return (pairs.groupBy(F.col("pair.skill_a").alias("skill_a"), F.col("pair.skill_b").alias("skill_b"))
                 .agg(F.sum("weight").alias("n_jobs")))


def skill_cooccurrence(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """Skill pairs with their joint count and lift."""
    n_total = jobs.count()
    per_skill = (jobs_with_skills(jobs.select("job_id"), bridge, terms)
                 .groupBy("skill_name").agg(F.count(F.lit(1)).alias("__n_skill")))
    pairs = skill_pairs(jobs, bridge, terms)
    a = per_skill.select(F.col("skill_name").alias("skill_a"), F.col("__n_skill").alias("__n_a"))
    b = per_skill.select(F.col("skill_name").alias("skill_b"), F.col("__n_skill").alias("__n_b"))
    return (pairs.join(a, "skill_a").join(b, "skill_b")
                 .select("skill_a", "skill_b", F.col("n_jobs").cast("long"),
                         (F.col("n_jobs") * F.lit(n_total) / (F.col("__n_a") * F.col("__n_b"))).alias("lift")))


def word_pairs(text_words: Column) -> Column:
    """Neighbouring words of a text in their order, each pair once."""
    pairs = F.transform(F.slice(text_words, 2, F.size(text_words)), lambda b, i: F.struct(
        F.get(text_words, i).alias("word_a"), b.alias("word_b")))
    return F.array_distinct(F.when(F.size(text_words) > 1, pairs))


def dictionary_candidates(jobs: DataFrame, terms: DataFrame, min_jobs: int = 20) -> DataFrame:
    """Word pairs that at least ``min_jobs`` postings hold, more than chance would have it, and no skill name does."""
    texts = jobs.select(words(search_text("title", "description")).alias("words"))
    n_total = jobs.count()
    pairs = (texts.select(F.inline(word_pairs(F.col("words")))).groupBy("word_a", "word_b")
                  .agg(F.count(F.lit(1)).alias("n_jobs")).where(F.col("n_jobs") >= min_jobs))
    counts = (texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_jobs))
    known = terms.select(words(F.col("skill_name")).alias("words")).select(F.inline(word_pairs(F.col("words"))))
    by_chance = F.col("n_a") * F.col("n_b")
    return (pairs.join(known, ["word_a", "word_b"], "left_anti")
                 .join(counts.toDF("word_a", "n_a"), "word_a").join(counts.toDF("word_b", "n_b"), "word_b")
                 .where(F.col("n_jobs") * n_total > by_chance)
                 .select("word_a", "word_b", "n_jobs", (F.col("n_jobs") * n_total / by_chance).alias("lift")))


def skill_demand_trend(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """Each skill's share of postings per week and its change from the week before.

    Every skill has a row in every week with postings, so one that nobody asks for falls to 0.
    """
    weekly = skill_demand_weekly(jobs, bridge, terms).select("week_start", "skill_name", "share")
    dated = jobs.where(F.col("posted_date").isNotNull()).select(monday_of("posted_date").alias("week"))
    weeks = F.array(*(F.lit(r["week"]) for r in dated.distinct().collect())).cast("array<date>")  # calendar weeks
    grid = weekly.select("skill_name").distinct().select("skill_name", F.explode(weeks).alias("week_start"))
    shares = grid.join(weekly, ["week_start", "skill_name"], "left").select(
        "week_start", "skill_name", F.coalesce("share", F.lit(0.0)).alias("share"))
    w = Window.partitionBy("skill_name").orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    return shares.withColumn("change", F.when(follows, F.col("share") - F.lag("share").over(w)))


def place_of(location: str = "location") -> Column:
    """The place that a location names, without case, outer spaces and what follows a comma."""
    return F.regexp_replace(F.lower(F.split(location, ",").getItem(0)), r"(?U)^\s+|\s+$", "")


def annual_salary(least: float = 2000) -> Column:
    """The maximum salary where it is one for a year, not a day rate or zero."""
    return F.when(F.col("salary_max") >= least, F.col("salary_max"))


def salary_by_place_annual(jobs: DataFrame, least: float = 2000) -> DataFrame:
    """Mean annual maximum salary per place, whatever its spelling; day rates and zeros don't count."""
    annual = annual_salary(least)
    return jobs.groupBy(place_of().alias("place")).agg(
        F.count(annual).alias("n_salaried"), F.bround(F.avg(annual)).cast("int").alias("avg_salary"))


def jobs_per_day_rolling(daily: DataFrame, days: int = 7) -> DataFrame:
    """Every calendar day between the first and last posting date, with the
    day's count and the sum and mean over it and the ``days - 1`` before.

    The rolling sum is built without a global window: each day's count is
    fanned out to the ``days`` days it contributes to and summed per target
    day, which stays fully parallel.
    """
    counts = daily.where(F.col("posted_date").isNotNull()).select("posted_date", "job_count")
    bounds = counts.agg(F.min("posted_date").alias("lo"), F.max("posted_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("posted_date"))
    fanned = counts.select(
        F.explode(F.sequence(F.col("posted_date"), F.date_add("posted_date", days - 1))).alias("posted_date"),
        "job_count")
    rolling = fanned.groupBy("posted_date").agg(F.sum("job_count").alias("rolling"))
    out = (calendar.join(counts, "posted_date", "left")
                   .join(rolling, "posted_date", "left"))
    total = F.coalesce("rolling", F.lit(0)).cast("long")
    return out.select("posted_date",
                      F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count"),
                      total.alias("rolling_7d"),
                      (total / F.lit(float(days))).alias("rolling_mean_7d"))


def approx_distinct_by_group(df: DataFrame, group: str, value: str, out: str, *,
                             rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct values per group: a HyperLogLog++ estimate for large groups,
    an exact count where the estimate is small.

    Groups whose estimate is under ``exact_below`` are re-counted exactly,
    reading only their rows; large groups keep the sketch estimate.
    """
    rows = df.where(F.col(value).isNotNull())
    est = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("__est"))
    small = est.where(F.col("__est") < exact_below).select(group)
    exact = (rows.join(small, rows[group].eqNullSafe(small[group]), "left_semi")
                 .groupBy(group).agg(F.countDistinct(value).alias("__exact")))
    return (est.join(exact, est[group].eqNullSafe(exact[group]), "left")
               .select(est[group].alias(group),
                       F.coalesce(F.col("__exact"), F.col("__est")).cast("long").alias(out)))


def approx_salary_quantiles(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per location: salaried postings and approximate p50 and p90 of salary_max."""
    q = F.percentile_approx("salary_max", [0.5, 0.9], accuracy)
    out = (jobs.where(F.col("salary_max").isNotNull())
               .groupBy("location")
               .agg(F.count(F.lit(1)).alias("n_salaried"), q.alias("__q")))
    return out.select("location", "n_salaried",
                      F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def open_postings_on(kept: DataFrame, as_of: str) -> DataFrame:
    """Postings open on a day (posted on or before, expiring on or after)."""
    day = F.to_date(F.lit(as_of))
    return (kept.where((F.col("posted_date") <= day) & (F.col("expiration_date") >= day))
                .groupBy("location").agg(F.count(F.lit(1)).alias("n_open")))


# ---------------------------------------------------------------- captured listings

def listing_lifetime(postings: DataFrame) -> DataFrame:
    rows = postings.select("job_id", "keyword_ord", run_date("run_id").alias("run_date"))
    return rows.groupBy("job_id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.countDistinct("run_date").alias("n_run_dates"),
        F.countDistinct("keyword_ord").alias("n_searches"),
        F.count(F.lit(1)).alias("n_listings"))


def expired_listings(postings: DataFrame) -> DataFrame:
    exp = parse_day_first(F.get_json_object("job_data", "$.expirationDate"), strict=False)
    rows = postings.select("job_id", run_date("run_id").alias("run_date"), exp.alias("__exp"))
    return (rows.where(F.col("__exp").isNotNull() & (F.col("run_date") > F.col("__exp")))
                .groupBy("job_id", "run_date")
                .agg(F.max(F.datediff("run_date", "__exp")).cast("int").alias("days_past")))


def keyword_overlap(postings: DataFrame) -> DataFrame:
    """Pairs of searches sharing postings: shared ids and Jaccard index.

    Each posting's set of searches is collected (bounded by the number of
    searches), postings are grouped by identical sets, and pairs are formed
    once per distinct set, weighted by how many postings share it.
    """
    per_job = (postings.select("job_id", "keyword_ord").distinct()
               .groupBy("job_id").agg(F.array_sort(F.collect_set("keyword_ord")).alias("kws")))
    sizes = (postings.select("job_id", "keyword_ord").distinct()
             .groupBy("keyword_ord").agg(F.count(F.lit(1)).alias("__n")))
    sets = per_job.groupBy("kws").agg(F.count(F.lit(1)).alias("weight"))
    pairs = sets.select("weight", F.explode(F.flatten(F.transform(
        "kws", lambda a, i: F.transform(F.slice("kws", i + 2, F.size("kws")),
                                        lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("pair"))
    shared = (pairs.groupBy(F.col("pair.a").alias("keyword_a"), F.col("pair.b").alias("keyword_b"))
                   .agg(F.sum("weight").cast("long").alias("shared")))
    na = sizes.select(F.col("keyword_ord").alias("keyword_a"), F.col("__n").alias("__na"))
    nb = sizes.select(F.col("keyword_ord").alias("keyword_b"), F.col("__n").alias("__nb"))
    return (shared.join(na, "keyword_a").join(nb, "keyword_b")
                  .select("keyword_a", "keyword_b", "shared",
                          (F.col("shared") / (F.col("__na") + F.col("__nb") - F.col("shared"))).alias("jaccard")))


def search_sets(postings: DataFrame) -> DataFrame:
    """(searches, n_postings): how many postings are listed by exactly these searches."""
    per_job = postings.groupBy("job_id").agg(F.array_sort(F.collect_set("keyword_ord")).alias("searches"))
    return per_job.groupBy("searches").agg(F.count(F.lit(1)).alias("n_postings"))


#: Searches that are compared at once, and the combinations of them that the driver holds, at most.
COMPARED, COMBINATIONS = 1024, 1 << 16


def search_cover_order(sets: DataFrame) -> DataFrame:
    """Searches in the order of what each adds to those picked before it, from ``search_sets``.

    Each step picks the search with the most postings that no picked one lists, the smaller
    number first among equals. What a search adds only falls while others are picked. So one pass
    counts how the searches that add most overlap, and settles all steps until another search
    could add more than each of them.
    """
    shared_root(sets.sparkSession)
    total = sets.agg(F.sum("n_postings")).first()[0]
    left, compared, steps, covered = sets, COMPARED, [], 0
    array = lambda searches: F.array(*map(F.lit, searches)).cast("array<bigint>")
    while True:
        most = (left.select("n_postings", F.explode("searches").alias("search")).groupBy("search")
                    .agg(F.sum("n_postings").alias("n")).orderBy(F.desc("n"), "search").limit(compared + 1).collect())
        if not most:
            break
        other = (most[compared]["n"], -most[compared]["search"]) if len(most) > compared else (0, 0)
        among = F.array_intersect("searches", array(r["search"] for r in most[:compared]))
        overlaps = (left.groupBy(among.alias("searches")).agg(F.sum("n_postings").alias("n"))
                        .where(F.size("searches") > 0).limit(COMBINATIONS + 1).collect())
        if len(overlaps) > COMBINATIONS:
            compared //= 2  # 16 searches have fewer combinations
            continue
        adds = {r["search"]: r["n"] for r in most[:compared]}
        listed = defaultdict(list)
        for place, r in enumerate(overlaps):
            for search in r["searches"]:
                listed[search].append(place)
        picked, taken = [], set()
        while best := max(((n, -search) for search, n in adds.items() if n), default=None):
            if best < other:
                break
            picked.append(-best[1])
            covered += best[0]
            steps.append((len(steps) + 1, picked[-1], best[0], covered / total))
            for place in set(listed[picked[-1]]) - taken:
                taken.add(place)
                for search in overlaps[place]["searches"]:
                    adds[search] -= overlaps[place]["n"]
        left = left.where(~F.arrays_overlap("searches", array(picked))).checkpoint()
    return sets.sparkSession.createDataFrame(
        steps, "step int, keyword_ord bigint, new_postings bigint, covered_share double")


def approx_distinct_postings_per_run_date(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (postings.select(run_date("run_id").alias("run_date"), "job_id")
                    .groupBy("run_date")
                    .agg(F.approx_count_distinct("job_id", rsd).alias("n_postings")))

