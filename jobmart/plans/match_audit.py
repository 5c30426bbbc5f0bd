"""How much of a skill's demand comes from inside longer words.

Matching looks for names anywhere in a text, so a short name such as ``ant`` is also found
in ``important``. An occurrence is whole if no letter or digit touches it; its host is the
occurrence with all letters and digits that touch it on either side.
"""

from __future__ import annotations

import re
from unicodedata import category

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from jobmart.functions.payload import search_text
from jobmart.operators.matching import match_skills

TOUCHING = r"[\p{L}\p{Nd}]"


def in_word(character: str) -> bool:
    kind = category(character)
    return kind[0] == "L" or kind == "Nd"


def hosts_of(text: str, name: str) -> list[str]:
    """The different hosts of a name in a text; ``_`` in the name stands for any character."""
    found = set()
    for at in re.finditer("(?s)(?=" + ".".join(map(re.escape, name.split("_"))) + ")", text):
        start, end = at.start(), at.start() + len(name)
        while start > 0 and in_word(text[start - 1]):
            start -= 1
        while end < len(text) and in_word(text[end]):
            end += 1
        found.add(text[start:end])
    return sorted(found)


@F.pandas_udf(ArrayType(StringType()))
def hosts(text: pd.Series, name: pd.Series) -> pd.Series:
    """``hosts_of`` each pair; none where the name is null."""
    return pd.Series([hosts_of(t, n) if isinstance(n, str) else [] for t, n in zip(text, name)], dtype=object)


def skill_match_audit(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """(skill_name, n_jobs, n_whole, false_share, top_host) of every name that a posting matches.

    ``top_host`` is the host in most of the postings that hold the name only inside longer words,
    null if there are none; ties go to the smallest. Names with ``%`` have no fixed extent and are left out.
    """
    names = terms.where(~F.contains("skill_name", F.lit("%"))).select(F.col("skill_name").alias("skill_id"), "skill_name")
    # a posting's text serves as its id here, so it needn't be joined to the matches again
    texts = jobs.select(search_text("title", "description").alias("search_text"))
    found = match_skills(texts.withColumn("job_id", F.col("search_text")), names.distinct())
    text, name = F.col("job_id"), F.col("skill_id")
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit("_"), F.lit(r"\E.\Q")), F.lit(r"\E"))
    whole = F.rlike(text, F.concat(F.lit(f"(?s)(?<!{TOUCHING})"), quoted, F.lit(f"(?!{TOUCHING})")))
    judged = found.select("job_id", "skill_id", whole.alias("whole"))
    wanted = lambda column: F.when(~F.col("whole"), column)
    # one row without a host for each posting, and one for each host
    rows = judged.select(name.alias("skill_name"), "whole", F.explode(
        F.concat(F.array(F.lit(None).cast("string")), hosts(wanted(text), wanted(name)))).alias("host"))
    counts = (rows.groupBy("skill_name", "host")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("whole").alias("n_whole")))
    posting = F.col("host").isNull()
    return (counts.groupBy("skill_name")
                  .agg(F.sum(F.when(posting, F.col("n"))).alias("n_jobs"), F.sum("n_whole").alias("n_whole"),
                       F.min(F.when(~posting, F.struct(-F.col("n"), "host"))).getField("host").alias("top_host"))
                  .select("skill_name", "n_jobs", "n_whole", (1 - F.col("n_whole") / F.col("n_jobs")).alias("false_share"),
                          "top_host"))
