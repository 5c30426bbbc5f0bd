"""Tag postings with the dictionary skills their text mentions.

A skill matches when its name, taken exactly as stored, occurs in the
lower-cased search text. ``_`` in a name stands for any one character and
``%`` for any run of characters (SQL ``LIKE``), so names holding them are
matched with ``LIKE``; every other name with a plain substring test. Names
shorter than three characters never take part.

Each posting is tested where it already lives and its text never moves. The
dictionary's size is counted first. Up to ``max_inline_terms`` names, each name
becomes its own literal test in one generated expression that yields the
posting's matched names (wildcard patterns compiled once), which are then joined
to the dictionary for their ids.

Larger dictionaries are indexed by short runs of characters. A text that holds a
name also holds every run of six characters in it (of three, in a short name), so
each name is filed under the one of its runs that the fewest postings hold. The runs of a posting are looked
up in this index, and only the names found there are compared with its text. The
work grows with the length of the texts and the number of near matches, not with
postings times names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.session import shared_root

MIN_TERM_LENGTH = 3
MAX_INLINE_TERMS = 1_000
#: Characters in a run. Each length that names need adds as many rows as a text has characters.
RUNS = (1, 2, 3, 6)
#: Bytes of names and runs that are broadcast at once; a larger index is used in parts.
MAX_INDEX_BYTES = 64 << 20


def eligible_terms(terms: DataFrame, min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """Dictionary terms long enough to take part in matching."""
    return terms.where(F.length("skill_name") >= min_length)


def term_matches(text: Column, name: Column) -> Column:
    wildcard = name.contains("_") | name.contains("%")
    like = F.expr(r"__text LIKE concat('%', replace(skill_name, '\\', '\\\\'), '%')")
    return F.when(wildcard, like).otherwise(F.instr(text, name) > 0)


def matched_names(text: Column, names: list[str]) -> Column:
    """The names (of a small, already collected dictionary) that ``text`` mentions.

    Each name becomes its own literal test, so wildcard patterns are
    compiled once and the whole expression stays in generated code.
    """
    tests = []
    for name in names:
        if "_" in name or "%" in name:
            hit = text.like("%" + name.replace("\\", "\\\\") + "%")
        else:
            hit = F.instr(text, name) > 0
        tests.append(F.when(hit, F.lit(name)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def runs(text: Column, length: int) -> Column:
    """The different runs of ``length`` neighbouring characters in a text."""
    if length == 0:
        return F.array(F.lit(""))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def run_index(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """(run, length, skill_id, skill_name): each name under the rarest of its runs; names that can't match are left out.

    Wildcards cut a name into pieces. The longest piece decides how long the run is; that of a
    name of wildcards alone is empty.
    """
    pieces = F.split("skill_name", "[_%]")
    longest = F.array_max(F.transform(pieces, F.length))
    length, found = F.lit(0), F.when(F.col("length") == 0, runs(F.col("piece"), 0))
    for n in RUNS:
        length = F.when(longest >= n, n).otherwise(length)
        found = found.when((F.col("length") == n) & (F.length("piece") >= n), runs(F.col("piece"), n))
    named = (terms.select("skill_id", "skill_name", length.alias("length"), F.explode(pieces).alias("piece"))
                  .select("skill_id", "skill_name", "length", F.explode(found).alias("run")).distinct())
    lengths = [r["length"] for r in named.select("length").distinct().collect()]  # some of RUNS
    frequency = (texts.select(text_runs(F.col("__text"), lengths)).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
                      .join(named.select("run").distinct(), "run", "left_semi"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run")).alias("rarest")
    return (named.join(frequency, "run", "left").groupBy("skill_id", "skill_name", "length").agg(rarest)
                 .where("rarest.n > 0").select("rarest.run", "length", "skill_id", "skill_name"))


def text_runs(text: Column, lengths: list[int]) -> Column:
    """One row for each different run of the given lengths in a text."""
    return F.explode(F.concat(*(runs(text, n) for n in lengths)) if lengths else F.array().cast("array<string>")).alias("run")


def match_skills(postings: DataFrame, terms: DataFrame, *, max_inline_terms: int = MAX_INLINE_TERMS,
                 max_index_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """(job_id, skill_id) for every posting and eligible term it mentions.

    ``postings`` carries ``job_id`` and ``search_text``; ``terms`` carries
    ``skill_id`` and ``skill_name``. The search text is computed once per
    posting before the join.
    """
    texts = postings.select("job_id", F.col("search_text").alias("__text"))
    eligible = eligible_terms(terms).select("skill_id", "skill_name")
    n_terms = eligible.count()
    if n_terms <= max_inline_terms:
        names = sorted({r.skill_name for r in eligible.select("skill_name").collect()})
        ids = F.broadcast(eligible.withColumnRenamed("skill_name", "__name"))
        return (texts.select("job_id", F.explode(matched_names(F.col("__text"), names)).alias("__name"))
                     .join(ids, "__name").select("job_id", "skill_id"))
    shared_root(postings.sparkSession)
    index = run_index(eligible, texts).checkpoint()
    lengths = [r["length"] for r in index.select("length").distinct().collect()]
    size = index.agg(F.sum(F.octet_length("skill_name") + F.octet_length("run"))).first()[0] or 0
    n_parts = size // max_index_bytes + 1
    looked_up = texts.select("job_id", "__text", text_runs(F.col("__text"), lengths))
    found = None
    for part in range(n_parts):
        names = index.where(F.pmod(F.xxhash64("skill_id"), F.lit(n_parts)) == part).drop("length")
        hits = (looked_up.join(F.broadcast(names), "run").where(term_matches(F.col("__text"), F.col("skill_name")))
                         .select("job_id", "skill_id"))
        found = hits if found is None else found.unionByName(hits)
    return found
