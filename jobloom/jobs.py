"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Parameters take the
defaults a daily run uses; jobs that stage, publish or snapshot write below
a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobloom.functions.dates import filter_recent, posted_on
from jobloom.functions.relevance import with_relevance
from jobloom.functions.urls import search_url
from jobloom.functions.text import education_sentences, mentions, skills_found, summary, title_kept
from jobloom.operators import analysis, boards, captures, listings, reports, search, store_ops
from jobloom.operators.extract import explode_records, parse_detail_pages, parse_result_pages
from jobloom.operators.pages import page_columns, trim_page_chains
from jobloom.plans import board as board_plan
from jobloom.plans.enrich import apply_answers, enrich_listings
from jobloom.plans import refresh as refresh_plan
from jobloom.plans import source_listings as sl_plan
from jobloom.schemas import EXTRACTED_HIT_COLUMNS, STAGED_COLUMNS
from jobloom.session import bounded_broadcast, materialized, new_work_dir, small_list
from jobloom.sources import staged_csv, store as store_io
from jobloom.sources.publish import publish_board, published
from jobloom.sources.tables import read_table

AS_OF = dt.date(2026, 6, 30)
FETCH_LIMIT = 100
TWO_CHANNEL_SOURCE = "campus_board"


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _patterns(spark, folder):
    return small_list(_t(spark, folder, "exclusion_stems"), "pattern", "stem_pos")


def _skills(spark, folder):
    return small_list(_t(spark, folder, "skill_terms"), "skill", "skill_pos")


def _skill_pairs(spark, folder):
    rows = _t(spark, folder, "skill_terms").select("skill_pos", "skill").orderBy("skill_pos").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("skill_terms: more than 10000 rows")
    return [(r["skill_pos"], r["skill"]) for r in rows]


# -- staged listings ------------------------------------------------------------

def add_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged row scored by keyword-hit count and first keyword number."""
    return with_relevance(_t(spark, folder, "staged_listings")).select(
        "scraper", "remote_or_lab", "job_id", "kw_idx", "kw_num", "kw_idx1")


def rank_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows in board order with their rank."""
    ranked = listings.rank_listings(_t(spark, folder, "staged_listings"))
    return ranked.select("rank", "scraper", "remote_or_lab", "job_id", "title", "kw_idx", "kw_num", "kw_idx1")


def sort_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged source's export position, comparing sort columns as text."""
    return listings.sort_staged(_t(spark, folder, "staged_listings")).select(
        "scraper", "pos", "job_id", "remote_or_lab", "kw_idx", "kw", "department")


def normalize_posted_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posted-date text of staged rows as dates relative to the as-of date."""
    s = _t(spark, folder, "staged_listings")
    return s.select("scraper", "remote_or_lab", "job_id", F.col("posted_date").alias("posted_raw"),
                    posted_on(F.col("posted_date"), AS_OF).alias("posted_on"))


def filter_recent_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows posted within 90 days of the as-of date, dates as MM/dd/yyyy."""
    return filter_recent(_t(spark, folder, "staged_listings"), AS_OF, 90).select(
        "scraper", "remote_or_lab", "job_id", "title", "posted_date")


def exclude_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose title matches no exclusion stem."""
    s = _t(spark, folder, "staged_listings").select(*STAGED_COLUMNS)
    return listings.exclude_titles(s, _patterns(spark, folder))


def build_job_board(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked board of recent postings, published as a new version."""
    staged = _t(spark, folder, "staged_listings")
    root = new_work_dir(spark, "board")
    board_plan.require_rows(staged)
    path = publish_board(board_plan.build_job_board(staged, AS_OF), root)
    if path is None:
        return board_plan.build_job_board(staged, AS_OF)
    return spark.read.parquet(path)


def patch_column(spark: SparkSession, folder: str) -> DataFrame:
    """The published board with its summary column replaced from the store by key,
    published again as a new version."""
    staged = _t(spark, folder, "staged_listings")
    root = new_work_dir(spark, "board")
    publish_board(board_plan.build_job_board(staged, AS_OF), root)
    current = published(spark, root)
    patched = store_ops.patch_column(current, _t(spark, folder, "description_store"), "summary")
    path = publish_board(patched, root)
    return spark.read.parquet(path) if path else patched


def _board(spark, folder):
    return board_plan.build_job_board(_t(spark, folder, "staged_listings"), AS_OF)


def deleted_postings_on_board(spark: SparkSession, folder: str) -> DataFrame:
    """Board rows whose stored detail page says the posting was withdrawn."""
    b = _board(spark, folder)
    st = _t(spark, folder, "description_store").filter(F.col("deleted")).select(
        F.col("source").alias("scraper"), "job_id", "fetched_date")
    return b.join(st, ["scraper", "job_id"], "inner").select(
        "rank", "scraper", "remote_or_lab", "job_id", "title", "fetched_date")


def board_skill_filter(spark: SparkSession, folder: str, skills=("Python", "SQL")) -> DataFrame:
    """Board rows whose stored description mentions every requested skill."""
    b = _board(spark, folder)
    st = _t(spark, folder, "description_store").select(
        F.col("source").alias("scraper"), "job_id", F.col("description").alias("_d"))
    cond = F.lit(True)
    for s in skills:
        cond = cond & mentions(F.col("_d"), s)
    return (b.join(st, ["scraper", "job_id"], "inner").filter(F.col("_d").isNotNull() & cond)
            .select("rank", "scraper", "remote_or_lab", "job_id", "title"))


def listing_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Postings one source stages under more than one channel."""
    return reports.listing_channel_overlap(_t(spark, folder, "staged_listings"))


def read_staged_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows written as one CSV dataset per source and read back as text."""
    staged = _t(spark, folder, "staged_listings").select(*STAGED_COLUMNS)
    root = new_work_dir(spark, "staged")
    staged_csv.stage_listings(staged, root, columns=STAGED_COLUMNS)
    return staged_csv.scan_staged(spark, root)


def select_uncached(spark: SparkSession, folder: str) -> DataFrame:
    """Staged postings whose description has never been stored, one per channel."""
    return store_ops.select_uncached(_t(spark, folder, "staged_listings"),
                                     _t(spark, folder, "description_store"))


def take_fetch_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The most relevant uncached postings per feed, at most the fetch budget."""
    return store_ops.take_fetch_budget(select_uncached(spark, folder), FETCH_LIMIT)


def attach_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with stored descriptions, summaries and education attached."""
    out = store_ops.attach_descriptions(_t(spark, folder, "staged_listings"),
                                        _t(spark, folder, "description_store"))
    return out.select("scraper", "remote_or_lab", "job_id", "title", "description", "summary",
                      "education_requirements", "ai_summary", "ai_education_requirements",
                      "ai_degree_level")


def pay_by_keyword_group(spark: SparkSession, folder: str) -> DataFrame:
    """What the listings found by each keyword number pay."""
    return reports.pay_by_keyword_group(_t(spark, folder, "staged_listings"))


# -- published boards -----------------------------------------------------------

def board_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Postings added to and dropped from each published board version."""
    return boards.board_diff(_t(spark, folder, "published_boards"))


def board_stays(spark: SparkSession, folder: str) -> DataFrame:
    """How long each posting stayed on the board, one row per stay."""
    return boards.board_stays(_t(spark, folder, "published_boards"))


def reposted_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that came back under a new id, with the one they repeat."""
    return boards.reposted_postings(_t(spark, folder, "published_boards"))


# -- description store ----------------------------------------------------------

def stale_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored descriptions of postings no staged dataset lists any more."""
    return store_ops.stale_store_rows(_t(spark, folder, "description_store"),
                                      _t(spark, folder, "staged_listings"))


def load_description_store(spark: SparkSession, folder: str) -> DataFrame:
    """The description store with its full typed schema."""
    return store_io.load_description_store(spark, f"{folder.rstrip('/')}/description_store.parquet")


def summarize_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """A short word-boundary summary of each stored description."""
    s = _t(spark, folder, "description_store")
    return s.select("source", "job_id", summary(F.col("description")).alias("summary"))


def extract_education(spark: SparkSession, folder: str) -> DataFrame:
    """The education-requirement sentences of each stored description."""
    s = _t(spark, folder, "description_store")
    return s.select("source", "job_id", education_sentences(F.col("description")).alias("education"))


def list_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The skills each stored description mentions, in skill-list order."""
    s = _t(spark, folder, "description_store")
    return s.select("source", "job_id", skills_found(F.col("description"), _skills(spark, folder)).alias("skills"))


def flag_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored posting with one flag per skill and the matching skills."""
    store = _t(spark, folder, "description_store").select("source", "job_id", "description")
    return reports.flag_skills(store, _skills(spark, folder)).drop("description")


def skill_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored postings overall, with any skill, and per skill flag."""
    return reports.skill_match_stats(_t(spark, folder, "description_store"), _skills(spark, folder))


def skill_demand_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each source's described postings mentioning each skill."""
    return reports.skill_demand_by_source(_t(spark, folder, "description_store"), _skill_pairs(spark, folder))


def degree_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored postings per source and assigned degree level."""
    return reports.degree_level_distribution(_t(spark, folder, "description_store"))


def prepare_analysis_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One model-analysis request per long, unanalysed stored description."""
    return analysis.prepare_analysis_requests(_t(spark, folder, "description_store"))


def parse_analysis_results(spark: SparkSession, folder: str) -> DataFrame:
    """Summary, education and degree level of each counting model response."""
    return analysis.parse_analysis_results(_t(spark, folder, "analysis_responses"))


def merge_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The store with parsed model results written into its analysis columns."""
    return store_ops.merge_analysis(_t(spark, folder, "description_store"),
                                    parse_analysis_results(spark, folder))


def enrich_store_with_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Answered requests applied to the store, saved as a new snapshot."""
    store = _t(spark, folder, "description_store")
    root = new_work_dir(spark, "store")
    path = store_io.write_description_store(apply_answers(store, _t(spark, folder, "analysis_responses")), root)
    return spark.read.parquet(path)


def analysis_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: descriptions waiting for analysis and how their responses went."""
    return reports.analysis_backlog(_t(spark, folder, "description_store"),
                                    _t(spark, folder, "analysis_responses"))


# -- search hits ----------------------------------------------------------------

def drop_unidentified(spark: SparkSession, folder: str) -> DataFrame:
    """Search hits that carry a title or an id."""
    return search.identified(_t(spark, folder, "search_hits"))


def number_productive_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Single-term queries numbered among those that returned identified hits."""
    return search.number_productive_queries(_t(spark, folder, "search_hits"),
                                            _t(spark, folder, "search_queries"))


def tag_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Identified hits with the keyword number and label of their query."""
    out = search.tag_search_hits(_t(spark, folder, "search_hits"), _t(spark, folder, "search_queries"))
    return out.select("hit_uid", "source", "channel", "query_pos", "page_no", "row_pos", "captured_at",
                      "title", "organization", "department", "location", "url", "salary", "category",
                      "posted_date", "priority", "employment_type", "job_id", "kw_idx", "kw")


def collapse_hits(spark: SparkSession, folder: str) -> DataFrame:
    """One listing per posting and feed, keeping every keyword in hit order."""
    return listings.listings_from_hits(_t(spark, folder, "search_hits"), _t(spark, folder, "search_queries"),
                                       _t(spark, folder, "search_feeds"))


def _source_listings(spark, folder):
    return sl_plan.source_listings(_t(spark, folder, "search_hits"), _t(spark, folder, "search_queries"),
                                   _t(spark, folder, "search_feeds"), _patterns(spark, folder))


def _sources(spark, folder):
    return small_list(_t(spark, folder, "search_feeds").select("source").distinct(), "source", "source")


def build_source_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked source listings from search hits, staged as one dataset per source."""
    ranked = materialized(_source_listings(spark, folder), "listings")
    root = new_work_dir(spark, "staged")
    sl_plan.stage_source_listings(ranked, root, _sources(spark, folder))
    return ranked


def keyword_group_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: hits returned, listings it found first, and those kept."""
    hits = _t(spark, folder, "search_hits")
    queries = _t(spark, folder, "search_queries")
    q = search.queries_once(queries).select("source", "channel", "query_pos")
    n_hits = search.identified(hits).groupBy("source", "channel", "query_pos").agg(
        F.count(F.lit(1)).alias("hits"))
    lst = listings.listings_from_hits(hits, queries, _t(spark, folder, "search_feeds"))
    kept = F.coalesce(F.col("title").isNotNull() & title_kept(F.col("title"), _patterns(spark, folder)),
                      F.lit(False))
    firsts = lst.groupBy("source", "channel", "query_pos").agg(
        F.count(F.lit(1)).alias("listings_first"), F.count_if(kept).alias("kept_first"))
    return (q.join(n_hits, ["source", "channel", "query_pos"], "left")
            .join(firsts, ["source", "channel", "query_pos"], "left")
            .select("source", "channel", "query_pos",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("hits", "listings_first", "kept_first")]))


def source_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: listings produced and kept, and whether a board can be published."""
    hits = _t(spark, folder, "search_hits")
    lst = listings.listings_from_hits(hits, _t(spark, folder, "search_queries"), _t(spark, folder, "search_feeds"))
    kept = listings.exclude_titles(lst, _patterns(spark, folder))
    return reports.source_run_report(lst, kept, _t(spark, folder, "search_feeds"))


def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """A quick estimate of distinct postings among each feed's hits."""
    return reports.approx_distinct_listings(_t(spark, folder, "search_hits"))


def date_postings_by_captures(spark: SparkSession, folder: str) -> DataFrame:
    """When each posting really went up, from all its captures."""
    return captures.date_postings_by_captures(_t(spark, folder, "search_hits"))


def field_fill_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, day and field, the share of captured listings with a value,
    against the week before."""
    return captures.field_fill_watch(_t(spark, folder, "search_hits"))


def order_queries_by_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's queries, those that add most postings first."""
    return captures.order_queries_by_gain(_t(spark, folder, "search_hits"), _patterns(spark, folder))


# -- site postings --------------------------------------------------------------

def search_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Which site postings each keyword query returns."""
    return search.search_postings(_t(spark, folder, "site_postings"), _t(spark, folder, "search_queries"))


def recent_keyword_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Recent site postings matching the keyword groups, excluded titles dropped,
    best first."""
    queries = _t(spark, folder, "search_queries")
    hits = search.identified(search.search_postings(_t(spark, folder, "site_postings"), queries))
    key = ["source", "channel", "job_id"]
    per_query = listings.first_per_query(hits, key, ["row_pos"], ["title", "posted_date"])
    labels = search.query_labels(None, queries, productive=per_query.select(*search.QUERY_KEY).distinct()) \
        .select("source", "channel", "query_pos", "kw_idx")
    tagged = per_query.join(bounded_broadcast(labels, bounded_by=queries), ["source", "channel", "query_pos"], "inner")
    merged = listings.lists_per_key(tagged, key, ["kw_idx"]).select(
        *key, "_f._first.title", "_f._first.posted_date",
        F.array_join(listings.repeated_labels("_q", "kw_idx"), ", ").alias("kw_idx"))
    kept = listings.exclude_titles(merged, _patterns(spark, folder))
    dated = kept.withColumn("posted_on", posted_on(F.col("posted_date"), AS_OF)) \
        .filter(F.col("posted_on") >= F.date_sub(F.lit(AS_OF.isoformat()).cast("date"), 90))
    ranked = listings.rank_listings(dated, ties=("source", "channel", "job_id"))
    return ranked.select("source", "channel", "job_id", "title", "posted_on", "kw_idx", "kw_num",
                         "kw_idx1", "rank")


def build_search_requests(spark: SparkSession, folder: str, max_pages: int = 3) -> DataFrame:
    """The crawl work table: one search URL per feed, query and result page."""
    feeds = _t(spark, folder, "search_feeds").dropDuplicates(["source", "channel"])
    q = search.queries_once(_t(spark, folder, "search_queries"))
    j = q.join(bounded_broadcast(feeds), ["source", "channel"], "inner")
    pages = j.filter(F.lit(max_pages > 0)).withColumn("page_no", F.explode(F.sequence(F.lit(0), F.lit(max_pages - 1))))
    return pages.select("source", "channel", "query_pos", F.col("page_no").cast("int"),
                        search_url(F.col("base_url"), F.col("kw_param"), F.col("terms"),
                                   F.col("page_no")).alias("url"))


# -- result pages ---------------------------------------------------------------

def _parsed_pages(spark, folder):
    return parse_result_pages(_t(spark, folder, "result_pages"), _t(spark, folder, "search_feeds"))


def _layout_hits(spark, folder, layout):
    # Only the feeds of this layout join the pages, so other pages are dropped
    # before any HTML is parsed.
    feeds = _t(spark, folder, "search_feeds").filter(F.col("layout") == layout)
    parsed = parse_result_pages(_t(spark, folder, "result_pages"), feeds)
    return explode_records(parsed, keep=["chain_id", "source", "channel", "query_pos", "page_no"])


def extract_card_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing card of card-layout result pages."""
    return _layout_hits(spark, folder, "cards").select(
        "chain_id", "source", "channel", "query_pos", "page_no", "row_pos", "title", "organization",
        "location", "url", "salary", "category", "posted_date", "priority",
        F.col("job_id").alias("job_code"))


def extract_table_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing row of table-layout result pages."""
    return _layout_hits(spark, folder, "table").select(
        "chain_id", "source", "channel", "query_pos", "page_no", "row_pos", "title", "department",
        "location", "posted_date", "employment_type", "url", "job_id")


def extract_grid_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per grid item of grid-layout result pages (both grid sources)."""
    return _layout_hits(spark, folder, "grid").select(
        "chain_id", "source", "channel", "query_pos", "page_no", "row_pos", "title", "department",
        "location", "url", "posted_date", "job_id")


def trim_page_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    """The result pages a crawler would have reached before each chain broke."""
    return page_columns(trim_page_chains(materialized(_parsed_pages(spark, folder), "parsed-pages")))


def page_capture_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, how complete the captured result-page chains are."""
    return reports.page_capture_health(_t(spark, folder, "result_pages"))


def _page_listings(spark, folder):
    feeds = _t(spark, folder, "search_feeds")
    hits = sl_plan.page_hits(_t(spark, folder, "result_pages"), feeds)
    return materialized(sl_plan.source_listings(hits, _t(spark, folder, "search_queries"), feeds,
                                                _patterns(spark, folder), tie="chain_id"), "listings")


def search_and_enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings from captured result pages with every description and analysis
    that detail pages and model answers give, staged per source."""
    return enrich_listings(_page_listings(spark, folder), _t(spark, folder, "description_store"), _t(spark, folder, "detail_pages"),
                           _t(spark, folder, "analysis_responses"), AS_OF, new_work_dir(spark, "enriched-run"), _sources(spark, folder))


def search_source_listings(spark: SparkSession, folder: str) -> DataFrame:
    """From captured result pages to staged, ranked listings for every source."""
    ranked = _page_listings(spark, folder)
    root = new_work_dir(spark, "staged")
    sl_plan.stage_source_listings(ranked, root, _sources(spark, folder))
    return ranked


def result_page_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every layout over the kept result pages."""
    return sl_plan.page_hits(_t(spark, folder, "result_pages"), _t(spark, folder, "search_feeds")) \
        .select(*EXTRACTED_HIT_COLUMNS)


# -- detail pages ---------------------------------------------------------------

def _parsed_details(spark, folder):
    return parse_detail_pages(_t(spark, folder, "detail_pages").filter(F.col("html").isNotNull()))


def extract_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The posting body of each captured detail page and its withdrawn flag."""
    return _parsed_details(spark, folder).select("source", "job_id", "attempt", "description",
                                                 "deleted", "resolved")


def extract_jobposting_jsonld(spark: SparkSession, folder: str) -> DataFrame:
    """The first embedded JobPosting of each detail page: description and education."""
    return _parsed_details(spark, folder).select(
        "source", "job_id", "attempt", F.col("jsonld_found").alias("found"),
        F.col("jsonld_description").alias("description"), F.col("jsonld_education").alias("education"))


def extract_by_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """A detail page's text from the first body selector that finds an element."""
    return _parsed_details(spark, folder).select(
        "source", "job_id", "attempt", F.col("sel_matched").alias("matched"), F.col("sel_text").alias("text"))


def resolve_fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting, the first fetch attempt that described or withdrew it."""
    parsed = parse_detail_pages(_t(spark, folder, "detail_pages"))
    return store_ops.resolve_fetch_attempts(parsed).select("source", "job_id", "attempt", "description",
                                                           "deleted")


def detail_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, how detail-page fetches ended."""
    return reports.detail_fetch_outcomes(parse_detail_pages(_t(spark, folder, "detail_pages")))


def upsert_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The store with every resolved detail page upserted, written as a new snapshot."""
    parsed = parse_detail_pages(_t(spark, folder, "detail_pages"))
    resolved = materialized(store_ops.resolve_fetch_attempts(parsed), "resolved")
    new_rows = store_ops.described_rows(resolved, AS_OF.isoformat())
    merged = store_ops.upsert_descriptions(_t(spark, folder, "description_store"), new_rows)
    root = new_work_dir(spark, "store")
    path = store_io.write_description_store(merged, root)
    return spark.read.parquet(path)


def fetch_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what one description refresh run saw, chose, resolved and stored."""
    staged = _t(spark, folder, "staged_listings")
    store = _t(spark, folder, "description_store")
    uncached = materialized(store_ops.select_uncached(staged, store), "uncached")
    selected = materialized(store_ops.take_fetch_budget(uncached, FETCH_LIMIT), "selected")
    resolved = materialized(refresh_plan.resolve_selected(_t(spark, folder, "detail_pages"), selected), "resolved")
    fetched = F.date_format(F.lit(AS_OF.isoformat()).cast("date"), "yyyy-MM-dd")
    new_store = store_ops.upsert_descriptions(store, store_ops.described_rows(resolved, fetched))

    feeds = ["scraper", "remote_or_lab"]
    gone = F.coalesce("deleted", F.lit(False))
    sel = selected.join(resolved.select(F.col("source").alias("scraper"), "job_id", "description", "deleted"),
                        ["scraper", "job_id"], "left")
    # Counts are added up in one grouping, in which feeds without a channel are
    # groups like any other.
    count = lambda df, **flags: df.select(*feeds, *[
        flags.get(c, F.lit(False)).cast("bigint").alias(c)
        for c in ("total", "uncached", "selected", "described", "deleted")])
    counts = (count(staged, total=F.lit(True)).unionByName(count(uncached, uncached=F.lit(True)))
              .unionByName(count(sel, selected=F.lit(True), deleted=gone,
                                 described=F.coalesce(F.col("description") != "", F.lit(False)) & ~gone))
              .groupBy(*feeds).agg(*[F.sum(c).alias(c) for c in ("total", "uncached", "selected", "described", "deleted")]))
    sizes = (store.select(F.lit(1).alias("before"), F.lit(0).alias("after"))
             .unionByName(new_store.select(F.lit(0).alias("before"), F.lit(1).alias("after")))
             .agg(F.sum("before").alias("store_before"), F.sum("after").alias("store_after")).withColumn("_one", F.lit(1)))
    out = counts.withColumn("_one", F.lit(1)).join(F.broadcast(sizes), "_one")  # one row
    return out.select(*feeds, _zero("total").alias("total"), _zero("uncached").alias("uncached"),
                      _zero("selected").alias("selected"), _zero("described").alias("described"),
                      _zero("deleted").alias("deleted"),
                      (_zero("selected") - _zero("described") - _zero("deleted")).alias("unresolved"),
                      _zero("store_before").alias("store_before"), _zero("store_after").alias("store_after"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def refresh_description_store(spark: SparkSession, folder: str) -> DataFrame:
    """One budgeted refresh run: the new store as a snapshot, and the listings
    staged again with its descriptions."""
    staged = _t(spark, folder, "staged_listings")
    return refresh_plan.refresh_description_store(
        staged, _t(spark, folder, "description_store"), _t(spark, folder, "detail_pages"),
        new_work_dir(spark, "store"), new_work_dir(spark, "staged"), FETCH_LIMIT, AS_OF)


def recheck_stored_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The store checked against newer captures of its postings' pages, written
    as a new snapshot, with what became of each row."""
    return refresh_plan.recheck_stored_postings(_t(spark, folder, "description_store"), _t(spark, folder, "detail_pages"),
                                                new_work_dir(spark, "store"))


def catch_up_description_store(spark: SparkSession, folder: str) -> DataFrame:
    """Budgeted refresh runs repeated until nothing is pending."""
    root = new_work_dir(spark, "store")
    store_io.write_description_store(_t(spark, folder, "description_store"), root)
    return refresh_plan.catch_up(spark, _t(spark, folder, "staged_listings"), root,
                                 _t(spark, folder, "detail_pages"), FETCH_LIMIT, AS_OF)



# -- streaming ------------------------------------------------------------------

def stream_staged_to_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board kept current from a stream of staged rows."""
    from jobloom.streaming import jobs as streams
    return streams.stream_staged_to_board(spark, f"{folder.rstrip('/')}/staged_listings.parquet",
                                          new_work_dir(spark, "stream-board"), AS_OF)


def stream_hits_to_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Source listings kept current from a stream of search hits."""
    from jobloom.streaming import jobs as streams
    return streams.stream_hits_to_listings(
        spark, f"{folder.rstrip('/')}/search_hits.parquet", _t(spark, folder, "search_queries"),
        _t(spark, folder, "search_feeds"), _patterns(spark, folder), new_work_dir(spark, "stream-listings"))


def stream_new_posting_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per posting in a stream of search hits that no board has shown."""
    from jobloom.streaming import jobs as streams
    return streams.stream_new_posting_alerts(spark, f"{folder.rstrip('/')}/search_hits.parquet", _t(spark, folder, "published_boards"),
                                             _patterns(spark, folder), new_work_dir(spark, "stream-alerts"))


def stream_result_pages_to_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The hit table kept current from a stream of captured result pages."""
    from jobloom.streaming import jobs as streams
    return streams.stream_result_pages_to_hits(spark, f"{folder.rstrip('/')}/result_pages.parquet",
                                               _t(spark, folder, "search_feeds"),
                                               new_work_dir(spark, "stream-hits"))


def stream_detail_pages_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """The description store kept current from a stream of detail captures."""
    from jobloom.streaming import jobs as streams
    return streams.stream_detail_pages_to_store(spark, f"{folder.rstrip('/')}/detail_pages.parquet",
                                                _t(spark, folder, "description_store"),
                                                new_work_dir(spark, "stream-store"))


# -- whole runs and caller parsers ------------------------------------------------

def run_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run over the captured pages, with the earlier staged
    datasets and the stored descriptions as its starting state."""
    from jobloom.plans.daily import run_daily_refresh as run
    work = new_work_dir(spark, "daily")
    stage_root, store_root, board_root = f"{work}/staged", f"{work}/store", f"{work}/board"
    staged_csv.stage_listings(_t(spark, folder, "staged_listings").select(*STAGED_COLUMNS), stage_root,
                              columns=STAGED_COLUMNS)
    store_io.write_description_store(_t(spark, folder, "description_store"), store_root)
    report = run(spark, _t(spark, folder, "result_pages"), _t(spark, folder, "search_feeds"),
                 _t(spark, folder, "search_queries"), _patterns(spark, folder),
                 _t(spark, folder, "detail_pages"), store_root, stage_root, board_root, AS_OF, FETCH_LIMIT,
                 responses=_t(spark, folder, "analysis_responses"))
    return report


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Result pages run through a caller-supplied parser (here: all links)."""
    from jobloom.functions.nodes import LINK_SCHEMA, page_links
    from jobloom.operators.extract import extract_listings as run
    schema = spark.createDataFrame([], LINK_SCHEMA).schema
    return run(_t(spark, folder, "result_pages"), page_links, schema, ["html", "base_url"],
               ["chain_id", "source", "channel", "query_pos", "page_no"])
