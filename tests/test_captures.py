"""What captures tell over time; all hits, pages and stored rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from jobloom.operators import captures, store_ops
from jobloom.schemas import STORE_COLUMNS
from jobloom.sources.store import load_description_store
from jobloom.streaming.jobs import stream_new_posting_alerts
from tests.test_streaming import _run_in_two_stops

HIT = "hit_uid bigint, source string, channel string, query_pos int, captured_at timestamp_ntz, job_id string, posted_date string, " \
      "title string, organization string, department string, location string, url string, salary string, category string, " \
      "priority string, employment_type string"


def hit(uid, day, job="1", posted="", query=0, title="Tutor", feed=("s", "c"), **more):
    names = [c.split()[0] for c in HIT.split(", ")]
    row = dict.fromkeys(names) | dict(hit_uid=uid, source=feed[0], channel=feed[1], query_pos=query, job_id=job, title=title,
                                      captured_at=dt.datetime(2026, 3, day, 23, 59), posted_date=posted, url="u") | more
    return tuple(row[n] for n in names)


def test_each_capture_dates_a_posting_from_its_own_day(spark):
    rows = [hit(1, 20, posted="5 days ago"), hit(2, 18, posted="2 days ago", feed=("s", "d")), hit(3, 25, posted="Today"),
            hit(4, 9, "2", "12/31/2026"), hit(5, 10, "2", None), hit(6, 9, "3", "2/28/2026"), hit(7, 9, "", "1/1/2026"), hit(8, 9, None)]
    got = captures.date_postings_by_captures(spark.createDataFrame(rows + rows[:2], HIT)).collect()
    day = lambda m, d: dt.date(2026, m, d)
    assert {tuple(r) for r in got} == {("s", "1", day(3, 15), day(3, 18), day(3, 25)), ("s", "2", day(3, 9), day(3, 9), day(3, 10)),
                                       ("s", "3", day(2, 28), day(3, 9), day(3, 9))}


def test_fill_is_compared_with_the_seven_days_before(spark):
    rows = [hit(1, 1, salary="$1"), hit(2, 2, salary=""), hit(3, 2, salary=" "), hit(3, 2, salary=" "), hit(4, 8, salary=""), hit(5, 9, salary="$2"), hit(6, 20, salary="")]
    got = captures.field_fill_watch(spark.createDataFrame(rows, HIT)).filter("field = 'salary'").orderBy("day").collect()
    assert [(r.day.day, r.listings, r.filled, r.share, r.share_before) for r in got] == [
        (1, 1, 1, 1.0, None), (2, 2, 1, 0.5, 1.0), (8, 1, 0, 0.0, 2 / 3), (9, 1, 1, 1.0, 1 / 3), (20, 1, 0, 0.0, None)]


def greedy(found):
    """Steps of one feed, tried out query by query; ``found`` maps queries to sets of ids."""
    seen, steps = set(), []
    while any(ids - seen for ids in found.values()):
        query = min(found, key=lambda q: (-len(found[q] - seen), q))
        steps.append((query, len(found[query] - seen)))
        seen |= found[query]
    return steps


def order_by_trying(rows):
    feeds = defaultdict(lambda: defaultdict(set))
    for source, channel, query, job in rows:
        feeds[source, channel][query].add(job)
    want = set()
    for feed, found in feeds.items():
        total, covered = len(set().union(*found.values())), 0
        for step, (query, added) in enumerate(greedy(found), 1):
            covered += added
            want.add((*feed, step, query, added, covered, covered / total))
    return want


def test_queries_are_ordered_by_what_they_add(spark):
    draw = random.Random(5)
    rows = [hit(n, 1, str(draw.randrange(25)), query=draw.randrange(9), feed=("s", draw.choice("cd"))) for n in range(120)]
    odd = [hit(200, 1, "x", query=20, title="Director"), hit(201, 1, "", query=21), hit(202, 1, None, query=22), hit(203, 1, "y", query=23, title=None)]
    got = captures.order_queries_by_gain(spark.createDataFrame(rows + odd + rows[:9], HIT), ["director"]).collect()
    assert len(got) == len({r.step for r in got if r.channel == "c"}) + len({r.step for r in got if r.channel == "d"})
    assert {tuple(r) for r in got} == order_by_trying([(r[1], r[2], r[3], r[5]) for r in rows])


def test_capture_reports_of_no_hits(spark):
    none = spark.createDataFrame([], HIT)
    assert captures.date_postings_by_captures(none).count() == captures.field_fill_watch(none).count() == 0
    assert captures.order_queries_by_gain(none, []).count() == 0


def stored(job, text, gone=False, on="2026-03-05T10:00:00"):
    row = dict.fromkeys(STORE_COLUMNS) | dict(job_id=job, source="s", description=text, summary="old", education_requirements="old",
                                              ai_summary="paid for", deleted=gone, fetched_date=on)
    return tuple(row[c] for c in STORE_COLUMNS)


def page(job, day, text, attempt=0):
    html = None if text is None else "<p>This is no longer an active posting</p>" if text == "gone" else f"<div id=jobDesc>{text}</div>"
    return ("s", job, attempt, dt.datetime(2026, 3, day, 8), html)


def test_alerts_go_out_once(spark, sf001, workdir):
    hits = spark.read.parquet(f"{sf001}/search_hits.parquet")
    boards = spark.read.parquet(f"{sf001}/published_boards.parquet").filter("hash(job_id) % 2 = 0")
    sent = []

    def run(inbox, work):
        alerts = stream_new_posting_alerts(spark, inbox, boards, ["director"], work, 1)
        sent.append({tuple(r) for r in alerts.collect()})
        assert alerts.count() == len(sent[-1]) == alerts.select("source", "job_id").distinct().count()
        return alerts

    alerts = _run_in_two_stops(spark, hits, workdir, run)
    assert sent[0] < sent[1]
    wanted = hits.filter("job_id != '' and not lower(title) like '%director%'")
    shown = {(r.scraper, r.job_id) for r in boards.collect()}
    assert {(r[0], r[1]) for r in sent[1]} == {(r.source, r.job_id) for r in wanted.collect()} - shown
    assert alerts.join(wanted, alerts.columns, "left_anti").count() == 0
