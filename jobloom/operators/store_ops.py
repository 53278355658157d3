"""Description-store operators: what to fetch, what resolved, and merging results."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from jobloom.functions.relevance import kw_idx1, kw_num
from jobloom.functions.text import education_sentences, summary
from jobloom.operators.ordering import rank_over
from jobloom.schemas import ANALYSIS_COLUMNS, STORE_COLUMNS

KEY = ["source", "job_id"]
FEED = ["scraper", "remote_or_lab"]


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def select_uncached(staged: DataFrame, store: DataFrame) -> DataFrame:
    """Staged postings with a key and a url whose (scraper, job_id) has no store
    row (withdrawn ones count as stored), one per (scraper, remote_or_lab,
    job_id): the most relevant row, then the smallest url.

    The first row per key is a ``min_by`` aggregate, which combines map-side,
    so no key's rows are gathered in one place.
    """
    stored = store.select(F.col("source").alias("scraper"), "job_id").distinct()
    cand = (staged.filter(_filled("job_id") & _filled("url"))
            .join(stored, ["scraper", "job_id"], "left_anti")
            .withColumns({"kw_num": kw_num(F.col("kw_idx")), "kw_idx1": kw_idx1(F.col("kw_idx"))}))
    order = F.struct(F.col("kw_idx1").isNull(), F.col("kw_idx1"),
                     F.col("kw_num").isNull(), -F.col("kw_num"), F.col("url"))
    first = cand.groupBy(*FEED, "job_id").agg(
        F.min_by(F.struct("url", "kw_num", "kw_idx1"), order).alias("_f"))
    return first.select("scraper", "remote_or_lab", "job_id", "_f.url", "_f.kw_num", "_f.kw_idx1")


def take_fetch_budget(uncached: DataFrame, limit: Optional[int] = 100) -> DataFrame:
    """The ``limit`` most relevant uncached postings per (scraper, remote_or_lab)
    with their 1-based ``pos``; ``None`` keeps all.

    With a limit within ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark
    plans a per-partition top-k ahead of the shuffle, so no task receives more
    than ``limit`` rows per feed from each input partition.  Without a limit,
    or with one beyond that threshold, positions come from the distributed
    rank (postings are unique per feed, so ranks do not tie).
    """
    order = [F.col("kw_idx1").asc_nulls_last(), F.col("kw_num").desc_nulls_last(),
             F.col("job_id").asc_nulls_last()]
    cols = ["scraper", "remote_or_lab", "job_id", "url", "pos"]
    threshold = int(uncached.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if limit is None or limit > threshold:
        ranked = rank_over(uncached, order, ["kw_idx1", "kw_num", "job_id"], within=FEED, name="pos")
        if limit is not None:
            ranked = ranked.filter(F.col("pos") <= limit)
        return ranked.select(*cols)
    w = Window.partitionBy(*FEED).orderBy(*order)
    return (uncached.withColumn("pos", F.row_number().over(w).cast("bigint"))
            .filter(F.col("pos") <= limit).select(*cols))


def resolve_fetch_attempts(parsed: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Per posting, the first attempt (below ``max_attempts``) that is withdrawn
    or has a description; postings without one are absent and stay pending."""
    ok = parsed.filter((F.col("attempt") < max_attempts) & F.coalesce(F.col("resolved"), F.lit(False)))
    extra = [c for c in ("page_education", "fetched_at") if c in parsed.columns]
    first = ok.groupBy(*KEY).agg(
        F.min_by(F.struct("attempt", "description", "deleted", *extra), F.col("attempt")).alias("_a"))
    return first.select(*KEY, *[F.col("_a")[c].alias(c) for c in ["attempt", "description", "deleted"] + extra])


def described_rows(resolved: DataFrame, fetched_date) -> DataFrame:
    """Store rows for resolved attempts: summary and education derived from the
    description (education falls back to the page's JSON-LD value, then '');
    analysis columns null; ``fetched_date`` as given (a Column or ISO text)."""
    desc = F.col("description")
    edu = education_sentences(desc)
    page_edu = F.col("page_education") if "page_education" in resolved.columns else F.lit(None)
    fd = fetched_date if not isinstance(fetched_date, str) else F.lit(fetched_date)
    return resolved.select(
        "job_id", "source", desc.alias("description"), summary(desc).alias("summary"),
        F.coalesce(F.nullif(edu, F.lit("")), F.nullif(page_edu, F.lit("")), F.lit("")).alias("education_requirements"),
        *[F.lit(None).cast("string").alias(c) for c in ANALYSIS_COLUMNS],
        F.col("deleted").cast("boolean").alias("deleted"), fd.cast("string").alias("fetched_date"))


def upsert_descriptions(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The store with ``new_rows`` added; a key with a new row is replaced entirely."""
    kept = store.join(new_rows.select(*KEY), KEY, "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(new_rows.select(*STORE_COLUMNS))


def newer_captures(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages of stored postings fetched on a later day than the stored row, or on
    any day if its ``fetched_date`` names none.

    The store side is only keys and dates, so no description is moved for it.
    """
    text = F.substring("fetched_date", 1, 10)
    day = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    stored = store.select(*KEY, day.alias("_stored_on"))
    return (pages.join(stored, KEY).filter(F.col("_stored_on").isNull() | (F.to_date("fetched_at") > F.col("_stored_on")))
            .drop("_stored_on"))


def recheck_stored(store: DataFrame, resolved: DataFrame) -> DataFrame:
    """The store after a look at newer captures, with an ``outcome`` per row.

    ``resolved`` holds at most one resolved capture per posting.  Rows without
    one are ``unchecked`` and stay as they are.  ``unchanged`` rows take only
    the capture's day, so their analysis stays; ``withdrawn`` and ``rewritten``
    ones become new rows, whose analysis has to be asked for again.
    """
    fresh = described_rows(resolved, F.date_format("fetched_at", "yyyy-MM-dd"))
    new = fresh.select(*KEY, F.struct(*[c for c in STORE_COLUMNS if c not in KEY]).alias("_new"))
    was_gone, is_gone = F.coalesce("deleted", F.lit(False)), F.coalesce("_new.deleted", F.lit(False))
    same_text = ~was_gone & ~is_gone & F.col("description").eqNullSafe(F.col("_new.description"))
    outcome = (F.when(F.col("_new").isNull(), "unchecked").when((was_gone & is_gone) | same_text, "unchanged")
               .when(is_gone, "withdrawn").otherwise("rewritten"))
    replaced = F.col("outcome").isin("withdrawn", "rewritten")
    checked = store.join(new, KEY, "left").withColumn("outcome", outcome)
    return checked.select(*KEY, "outcome", *[
        F.when(replaced | ((F.col("outcome") == "unchanged") & F.lit(c == "fetched_date")), F.col("_new")[c])
        .otherwise(F.col(c)).alias(c) for c in STORE_COLUMNS if c not in KEY])


def attach_descriptions(staged: DataFrame, store: DataFrame, with_analysis: bool = False) -> DataFrame:
    """Staged rows with the stored description, summary and education (and with
    ``with_analysis`` the three analysis columns); unmatched rows get nulls and
    the row count is unchanged."""
    cols = ["description", "summary", "education_requirements"]
    add = cols + (ANALYSIS_COLUMNS if with_analysis else [])
    right = store.select(F.col("source").alias("_src"), F.col("job_id").alias("_jid"),
                         *[F.col(c).alias("_s_" + c) for c in add])
    out = staged.join(right, (staged["scraper"] == right["_src"]) & (staged["job_id"] == right["_jid"]), "left")
    repl = {c: F.col("_s_" + c) for c in add}
    if not with_analysis:
        repl.update({c: F.lit(None).cast("string") for c in ANALYSIS_COLUMNS})
    return out.withColumns(repl).drop("_src", "_jid", *["_s_" + c for c in add])


def merge_analysis(store: DataFrame, results: DataFrame) -> DataFrame:
    """Write parsed results into the analysis columns where a result exists (even
    '' or null values overwrite); other rows and columns are unchanged."""
    r = results.select(*KEY, F.lit(True).alias("_hit"),
                       F.col("summary").alias("_sum"), F.col("education_requirements").alias("_edu"),
                       F.col("degree_level").alias("_lvl"))
    out = store.join(r, KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.withColumns({
        "ai_summary": F.when(hit, F.col("_sum")).otherwise(F.col("ai_summary")),
        "ai_education_requirements": F.when(hit, F.col("_edu")).otherwise(F.col("ai_education_requirements")),
        "ai_degree_level": F.when(hit, F.col("_lvl")).otherwise(F.col("ai_degree_level")),
    }).select(*STORE_COLUMNS)


def patch_column(published: DataFrame, updates: DataFrame, column: str,
                 left_key: Sequence[str] = ("scraper", "job_id"),
                 right_key: Sequence[str] = ("source", "job_id")) -> DataFrame:
    """Replace ``column`` of the published table with the matching update's value
    (by key, never by position); unmatched rows keep theirs."""
    if column not in published.columns or column not in updates.columns:
        raise ValueError(f"column {column!r} must exist in both tables")
    u = updates.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_key)],
                       F.col(column).alias("_new"), F.lit(True).alias("_hit")).dropDuplicates(
        [f"_k{i}" for i in range(len(right_key))])
    cond = None
    for i, l in enumerate(left_key):
        c = published[l] == u[f"_k{i}"]
        cond = c if cond is None else cond & c
    out = published.join(u, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.withColumn(column, F.when(hit, F.col("_new")).otherwise(F.col(column))) \
        .select(*published.columns)


def stale_store_rows(store: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored descriptions whose (source, job_id) no staged dataset lists any
    more: the rows a store pruning would drop, since cached rows never expire
    on their own.  An anti-join on the key; the staged side is reduced to its
    distinct keys first, a partial aggregate before the shuffle."""
    live = staged.select(F.col("scraper").alias("source"), "job_id").distinct()
    return store.join(live, KEY, "left_anti").select("source", "job_id", "deleted", "fetched_date")
