"""Run reports and data-quality summaries.

Every report is an aggregate whose partial step runs before the shuffle, so a
hot group (one source holding most rows) is combined map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from jobloom.functions.text import mentions
from jobloom.operators.analysis import counting_keys, needs_analysis
from jobloom.operators.search import identified

FEED = ["source", "channel"]


def flag_name(skill: str) -> str:
    """The flag column of a skill; skills differing only in case share one."""
    return "has_" + skill.lower()


def flag_skills(df: DataFrame, skills: Sequence[str], text: str = "description") -> DataFrame:
    """One ``has_<skill>`` Boolean per skill (whole word, any case, false on
    null) and ``matched_keywords``: the matching skills joined with ', ' in
    list order."""
    flags = {}
    for s in skills:
        flags[flag_name(s)] = mentions(F.col(text), s)
    matched = F.concat_ws(", ", *[F.when(mentions(F.col(text), s), F.lit(s)) for s in skills]) \
        if skills else F.lit("")
    return df.withColumns(flags).withColumn("matched_keywords", matched)


def skill_match_stats(store: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Rows overall ('total'), with any flag ('any_skill') and per flag; flags
    with no match are omitted."""
    names = list(dict.fromkeys(flag_name(s) for s in skills))
    flagged = flag_skills(store, skills)
    anyf = F.lit(False)
    for n in names:
        anyf = anyf | F.col(f"`{n}`")
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(anyf).alias("any_skill")]
    aggs += [F.count_if(F.col(f"`{n}`")).alias(f"_f{i}") for i, n in enumerate(names)]
    one = flagged.agg(*aggs)
    stack = [F.struct(F.lit("total").alias("measure"), F.col("total").alias("postings")),
             F.struct(F.lit("any_skill").alias("measure"), F.col("any_skill").alias("postings"))]
    stack += [F.struct(F.lit(n).alias("measure"), F.col(f"_f{i}").alias("postings"))
              for i, n in enumerate(names)]
    out = one.select(F.explode(F.array(*stack)).alias("m")).select("m.measure", "m.postings")
    return out.filter(F.col("measure").isin("total", "any_skill") | (F.col("postings") > 0))


def skill_demand_by_source(store: DataFrame, skills: Sequence[tuple]) -> DataFrame:
    """Per source and skill: described, live postings, those mentioning the skill,
    and their share.  ``skills`` is a list of ``(skill_pos, skill)``; all counts
    come from one aggregate pass with one native match per skill."""
    live = store.filter((F.col("description") != "") & ~F.coalesce(F.col("deleted"), F.lit(False)))
    aggs = [F.count(F.lit(1)).alias("postings")]
    aggs += [F.count_if(mentions(F.col("description"), s)).alias(f"_m{i}") for i, (_, s) in enumerate(skills)]
    per = live.groupBy("source").agg(*aggs)
    rows = [F.struct(F.lit(s).alias("skill"), F.lit(pos).cast("int").alias("skill_pos"),
                     F.col(f"_m{i}").alias("matching")) for i, (pos, s) in enumerate(skills)]
    out = per.select("source", "postings", F.explode(F.array(*rows)).alias("k"))
    return out.select("source", "k.skill", "k.skill_pos", "postings", "k.matching",
                      (F.col("k.matching") / F.col("postings")).alias("share"))


def source_run_report(listings: DataFrame, kept: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: listings found, listings kept after exclusion, whether the feed
    produced any, and whether any feed did (so a board can be published)."""
    n = listings.groupBy(*FEED).agg(F.count(F.lit(1)).alias("listings"))
    k = kept.groupBy(*FEED).agg(F.count(F.lit(1)).alias("kept"))
    out = (feeds.select(*FEED).dropDuplicates(FEED)
           .join(n, FEED, "left").join(k, FEED, "left")
           .select(*FEED, F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                   F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))
    out = out.withColumn("produced", F.col("listings") > 0)
    any_produced = out.agg(F.bool_or("produced").alias("publishable")).withColumn("_one", F.lit(1))
    return (out.withColumn("_one", F.lit(1)).join(F.broadcast(any_produced), "_one")  # one row
            .select(*FEED, "listings", "kept", "produced",
                    F.coalesce("publishable", F.lit(False)).alias("publishable")))


def page_capture_health(pages: DataFrame) -> DataFrame:
    """Per feed: chains, page rows, failed fetches, chains with missing page
    numbers and repeated captures."""
    per_chain = pages.groupBy(*FEED, "chain_id").agg(
        F.count_distinct("page_no").alias("_pages"), F.max("page_no").alias("_max"))
    gaps = per_chain.groupBy(*FEED).agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("_pages") != F.col("_max") + 1).alias("gapped_chains"))
    distinct_rows = pages.select(*FEED, "chain_id", "page_no", "captured_at", F.sha2("html", 256).alias("_h"),
                                 F.col("html").isNull().alias("_n")).distinct() \
        .groupBy(*FEED).agg(F.count(F.lit(1)).alias("_distinct"))
    rows = pages.groupBy(*FEED).agg(F.count(F.lit(1)).alias("pages"),
                                    F.count_if(F.col("html").isNull()).alias("failed"))
    return (rows.join(gaps, FEED).join(distinct_rows, FEED)
            .select(*FEED, "chains", "pages", "failed", "gapped_chains",
                    (F.col("pages") - F.col("_distinct")).alias("repeated")))


def degree_level_distribution(store: DataFrame) -> DataFrame:
    """Stored rows per source and assigned degree level (null is its own group),
    with the share of the source's rows."""
    per = store.groupBy("source", "ai_degree_level").agg(F.count(F.lit(1)).alias("postings"))
    tot = store.groupBy("source").agg(F.count(F.lit(1)).alias("_tot"))
    return per.join(tot, "source").select("source", "ai_degree_level", "postings",
                                          (F.col("postings") / F.col("_tot")).alias("share"))


def analysis_backlog(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Per source: rows waiting for analysis, and of those how many have a
    counting response, a response that does not count, or none."""
    eligible = store.filter(needs_analysis()).select("source", "job_id")
    counted = counting_keys(responses).withColumn("_counts", F.lit(True))
    any_resp = responses.select("source", "job_id").distinct().withColumn("_resp", F.lit(True))
    e = eligible.join(counted, ["source", "job_id"], "left").join(any_resp, ["source", "job_id"], "left")
    per = e.groupBy("source").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(F.coalesce("_counts", F.lit(False))).alias("answered"),
        F.count_if(F.coalesce("_resp", F.lit(False)) & ~F.coalesce("_counts", F.lit(False))).alias("failed"),
        F.count_if(~F.coalesce("_resp", F.lit(False))).alias("waiting"))
    sources = store.select("source").distinct()
    return sources.join(per, "source", "left").select(
        "source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                    for c in ("eligible", "answered", "failed", "waiting")])


def detail_fetch_outcomes(parsed: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Per source: distinct keys, keys described at the first attempt, described
    on a retry, withdrawn, and unresolved (no resolving attempt below the
    limit); the four add up to the keys."""
    ok = parsed.filter((F.col("attempt") < max_attempts) & F.coalesce("resolved", F.lit(False)))
    first = ok.groupBy("source", "job_id").agg(
        F.min_by(F.struct("attempt", "deleted"), F.col("attempt")).alias("_a"))
    keys = parsed.select("source", "job_id").distinct()
    j = keys.join(first, ["source", "job_id"], "left")
    res = F.col("_a").isNotNull()
    dele = F.coalesce(F.col("_a.deleted"), F.lit(False))
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(res & ~dele & (F.col("_a.attempt") == 0)).alias("first_try"),
        F.count_if(res & ~dele & (F.col("_a.attempt") > 0)).alias("on_retry"),
        F.count_if(res & dele).alias("withdrawn"),
        F.count_if(~res).alias("unresolved"))


def listing_channel_overlap(staged: DataFrame) -> DataFrame:
    """Postings a source stages under two or more channels, with the channels
    (sorted) and the number of staged rows."""
    s = staged.filter((F.coalesce("job_id", F.lit("")) != "") & F.col("remote_or_lab").isNotNull())
    g = s.groupBy("scraper", "job_id").agg(
        F.array_sort(F.collect_set("remote_or_lab")).alias("channels"),
        F.count(F.lit(1)).alias("n_rows"))
    return g.filter(F.size("channels") >= 2)


def approx_distinct_listings(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``job_id`` values per feed among identified hits
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    return identified(hits).groupBy(*FEED).agg(
        F.approx_count_distinct("job_id", rsd).cast("double").alias("estimate"))


def pay_by_keyword_group(staged: DataFrame) -> DataFrame:
    """What the listings found by each keyword number pay: medians of their
    lowest and highest amounts, per feed and pay unit.

    Amounts are read from free text ('$52,000 - $60,500 a year').  A listing
    counts once for each of its keyword numbers; entries that are no 64-bit
    number are left out.  The exact medians merge counts per amount before the
    shuffle, so a feed that holds most listings costs no more than its amounts.
    """
    found = F.regexp_extract_all("salary", F.lit(r"\$([0-9][0-9,]*(?:\.[0-9]+)?)"))
    amounts = F.transform(found, lambda a: F.replace(a, F.lit(","), F.lit("")).cast("double"))
    numbers = F.transform(F.split("kw_idx", ", "), lambda n: F.when(n.rlike("^-?[0-9]+$"), n.try_cast("bigint")))
    paid = (staged.select("scraper", "remote_or_lab", "salary", amounts.alias("amounts"),
                          F.array_distinct(F.array_compact(numbers)).alias("numbers"))
            .filter(F.size("amounts") > 0))
    unit = F.when(F.lower("salary").contains("hour"), "hour").otherwise("year")
    return (paid.select("scraper", "remote_or_lab", F.explode("numbers").alias("kw_number"), unit.alias("pay_unit"),
                        F.array_min("amounts").alias("low"), F.array_max("amounts").alias("high"))
            .groupBy("scraper", "remote_or_lab", "kw_number", "pay_unit")
            .agg(F.count(F.lit(1)).alias("listings"), F.median("low").alias("median_low"), F.median("high").alias("median_high")))
