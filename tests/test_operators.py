"""Hand-written cases for the DataFrame operators."""

import datetime as dt

from pyspark.sql import functions as F

from jobloom.functions.dates import filter_recent, posted_on
from jobloom.operators import listings, search, store_ops
from jobloom.operators.ordering import rank_over
from jobloom.operators.pages import trim_page_chains
from jobloom.operators.reports import flag_skills, skill_match_stats
from jobloom.functions.relevance import rank_key, rank_order, with_relevance

D = dt.date


def test_posted_dates(spark):
    cases = [("Today", D(2024, 3, 31)), ("yesterday", D(2024, 3, 30)), ("5 days ago", D(2024, 3, 26)),
             ("3 months ago", D(2024, 1, 1)), ("13 weeks ago", D(2023, 12, 31)), ("1/5/2024", D(2024, 1, 5)),
             ("12/31/2030", D(2030, 12, 31)), ("1 year ago", D(2024, 3, 31)), ("2020-01-01", D(2024, 3, 31)),
             ("1/5/24", D(2024, 3, 31)), ("2/30/2024", D(2024, 3, 31)), ("", D(2024, 3, 31)),
             ("30+ days ago", D(2024, 3, 31)), ("a week ago", D(2024, 3, 31)), (None, None),
             ("  TODAY\t", D(2024, 3, 31)), ("99999999 days ago", D(1, 1, 1)), ("12345678901234567890123 weeks ago", D(1, 1, 1))]
    df = spark.createDataFrame(cases, "raw string, want date")
    got = df.select("want", posted_on(F.col("raw"), "2024-03-31").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]
    kept = filter_recent(df.withColumnRenamed("raw", "posted_date"), "2024-03-31", 90).collect()
    assert {r.posted_date for r in kept} >= {"01/01/2024", "01/05/2024", "12/31/2030"}
    assert "12/31/2023" not in {r.posted_date for r in kept}
    assert len(kept) == len(cases) - 4  # 13 weeks ago, the two oldest and null go


def _hits(spark, rows):
    return spark.createDataFrame(rows, "hit_uid bigint, source string, channel string, query_pos int, page_no int, "
                                       "row_pos bigint, captured_at timestamp_ntz, title string, job_id string")


def test_collapse_keeps_hit_order_and_repeats(spark):
    t0 = dt.datetime(2026, 1, 1)
    queries = spark.createDataFrame(
        [("s", "c", 0, 2, ["red", "blue"], True), ("s", "c", 1, 10, ["small"], True)],
        "source string, channel string, query_pos int, kw_idx int, terms array<string>, grouped boolean")
    feeds = spark.createDataFrame([("s", "c", ", ")], "source string, channel string, kw_sep string")
    hits = _hits(spark, [(1, "s", "c", 0, 0, 0, t0, "A", "9"), (2, "s", "c", 0, 1, 3, t0, "B", "9"),
                         (3, "s", "c", 1, 0, 0, t0, "C", "9"), (4, "s", "c", 1, 0, 1, t0, "X", ""),
                         (5, "s", "c", 0, 0, 2, t0, "Y", ""), (6, "s", "c", 0, 0, 5, t0, "", "")])
    hits = hits.select("*", *[F.lit(None).cast("string").alias(c) for c in listings.FIRST_HIT_FIELDS
                              if c not in ("title",)])
    tagged = search.tag_search_hits(hits, queries)
    out = {r.job_id: r for r in listings.collapse_hits(tagged, feeds).collect()}
    assert out["9"].title == "A" and out["9"].kw_idx == "2, 2, 10"
    assert out["9"].kw == "[red | blue], [red | blue], [small]"
    assert out[""].title == "Y" and out[""].kw_idx == "2, 10"
    scored = with_relevance(listings.collapse_hits(tagged, feeds)).filter(F.col("job_id") == "9").first()
    assert (scored.kw_num, scored.kw_idx1) == (3, 2)


def test_number_productive_queries(spark):
    t0 = dt.datetime(2026, 1, 1)
    queries = spark.createDataFrame([("s", "c", i, None, [f"t{i}"], False) for i in range(3)],
                                    "source string, channel string, query_pos int, kw_idx int, "
                                    "terms array<string>, grouped boolean")
    hits = _hits(spark, [(i, "s", "c", q, 0, i, t0, "T", "1") for i, q in enumerate([0, 0, 0, 0, 2])])
    got = {r.query_pos: r.kw_idx for r in search.number_productive_queries(hits, queries).collect()}
    assert got == {0: 1, 1: None, 2: 2}


def test_exclusion(spark):
    df = spark.createDataFrame([("Directory Admin",), ("Analyst",), (None,), ("Sr. Nurse",)], "title string")
    assert [r.title for r in listings.exclude_titles(df, ["director", "NURSE"]).collect()] == ["Analyst"]
    assert len(listings.exclude_titles(df, []).collect()) == 3


def test_rank_order_ties_and_nulls(spark):
    df = spark.createDataFrame([("10, 1, 1, 1, 1", "a"), ("2", "b"), (None, "c"), ("2, 3, 4", "d"), ("2, 3, 4", "d")],
                               "kw_idx string, job_id string")
    ranked = rank_over(with_relevance(df), rank_order("job_id"), rank_key("job_id"), partitions=3) \
        .orderBy("rank").collect()
    assert [(r.kw_idx1, r.kw_num, r.rank) for r in ranked] == [
        (2, 3, 1), (2, 3, 1), (2, 1, 3), (10, 5, 4), (None, None, 5)]


def test_rank_over_matches_window_on_many_partitions(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("k"))
    got = rank_over(df, [F.col("k").asc()], ["k"], within=["g"], partitions=5)
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_over_spreads_a_hot_tie_group(spark):
    from pyspark.sql import Window
    # A third of the rows tie on one key; keys and groups include nulls.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 2).alias("g"),
        F.when(F.col("id") < 1000, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id") % 17).alias("k"),
        F.col("id").alias("payload"))
    order = [F.col("k").desc_nulls_last()]
    got = rank_over(df, order, ["k"], within=["g"], partitions=9)
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(*order)))
    # With nine partitions of about 333 rows, each group's tie on k = 7 (over
    # 400 rows) spans more than one partition, so carried ranks are exercised.
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_trim_page_chains(spark):
    rec = [{"row_pos": 0, "title": "t", "job_id": "1"}]
    schema = ("chain_id bigint, source string, channel string, query_pos int, page_no int, has_next boolean, "
              "records array<struct<row_pos:bigint,title:string,job_id:string>>")
    rows = [(1, "s", "c", 0, 0, True, rec), (1, "s", "c", 0, 1, False, rec), (1, "s", "c", 0, 2, True, rec),
            (2, "s", "c", 1, 0, True, rec), (2, "s", "c", 1, 1, True, []), (2, "s", "c", 1, 2, True, rec),
            (3, "s", "c", 2, 1, True, rec),
            (4, "s", "c", 3, 0, True, rec), (4, "s", "c", 3, 0, True, rec), (4, "s", "c", 3, 1, None, None)]
    kept = trim_page_chains(spark.createDataFrame(rows, schema))
    assert sorted((r.chain_id, r.page_no) for r in kept.collect()) == [(1, 0), (1, 1), (2, 0), (4, 0), (4, 0)]


def test_store_refresh_steps(spark):
    staged = spark.createDataFrame(
        [("x", "r", str(i), f"u{i}", str(i)) for i in range(1, 6)],
        "scraper string, remote_or_lab string, job_id string, url string, kw_idx string")
    store = spark.createDataFrame([("1", "x", "old", "", "", None, None, None, False, "2026-01-01")],
                                  "job_id string, source string, description string, summary string, "
                                  "education_requirements string, ai_summary string, "
                                  "ai_education_requirements string, ai_degree_level string, deleted boolean, "
                                  "fetched_date string")
    batch = store_ops.take_fetch_budget(store_ops.select_uncached(staged, store), 3)
    assert sorted(r.job_id for r in batch.collect()) == ["2", "3", "4"]
    parsed = spark.createDataFrame(
        [("x", "2", 0, "", False, False), ("x", "2", 1, "Two", False, True), ("x", "3", 0, "", True, True),
         ("x", "4", 0, "", False, False), ("x", "4", 1, None, None, None)],
        "source string, job_id string, attempt int, description string, deleted boolean, resolved boolean")
    resolved = store_ops.resolve_fetch_attempts(parsed)
    new = store_ops.upsert_descriptions(store, store_ops.described_rows(resolved, "2026-06-30"))
    assert sorted(r.job_id for r in new.collect()) == ["1", "2", "3"]
    again = store_ops.take_fetch_budget(store_ops.select_uncached(staged, new), 3)
    assert sorted(r.job_id for r in again.collect()) == ["4", "5"]
    once = store_ops.upsert_descriptions(new, store_ops.described_rows(resolved, "2026-06-30"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, new.collect()))


def test_budget_beyond_top_k_threshold_uses_the_rank(spark):
    # Two feeds with ties on relevance, null keyword numbers and a hot feed.
    rows = ([("hot", "r", f"j{i:03d}", f"u{i}", str(i % 4 + 1) + ", 1" * (i % 3)) for i in range(60)]
            + [("hot", "r", f"n{i}", f"v{i}", None) for i in range(5)]
            + [("cold", "l", f"c{i}", f"w{i}", "2") for i in range(4)])
    uncached = store_ops.select_uncached(
        spark.createDataFrame(rows, "scraper string, remote_or_lab string, job_id string, url string, "
                                    "kw_idx string"),
        spark.createDataFrame([], "job_id string, source string"))
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    top_k = sorted(map(tuple, store_ops.take_fetch_budget(uncached, 7).collect()))
    before = spark.conf.get(key)
    spark.conf.set(key, "5")
    try:
        ranked = sorted(map(tuple, store_ops.take_fetch_budget(uncached, 7).collect()))
    finally:
        spark.conf.set(key, before)
    assert ranked == top_k
    assert len(top_k) == 7 + 4


def test_bounded_broadcast_hints_only_within_the_bound(spark):
    from jobloom.session import bounded_broadcast

    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k bigint, v string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(small, max_rows=3))
    assert not hinted(bounded_broadcast(small, max_rows=2))
    assert hinted(bounded_broadcast(small, max_rows=2, bounded_by=small.limit(1)))
    want = sorted(map(tuple, big.join(small, "k").collect()))
    for side in (bounded_broadcast(small, max_rows=3), bounded_broadcast(small, max_rows=2)):
        assert sorted(map(tuple, big.join(side, "k").collect())) == want
