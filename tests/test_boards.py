"""Board history against plain Python; all board rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from jobloom.operators import boards, reports

DAY = [dt.datetime(2026, 1, 1) + dt.timedelta(days=d) for d in (0, 7, 8, 30, 31, 60)]
SCHEMA = ("published_at timestamp_ntz, scraper string, job_id string, title string, organization string, department string,"
          "location string, url string")


def made_up_boards(spark):
    draw = random.Random(4)
    rows = [(at, draw.choice("ab"), draw.choice(["1", "2", "3", "10", "\uffee", "\U0001f600", "", None]), draw.choice(["Tutor", " tutor\u2003", "TUTOR", "Aide", None]),
             draw.choice(["o", None]), None, draw.choice(["x", ""]), draw.choice("uv")) for at in DAY for _ in range(7)]
    return rows, spark.createDataFrame(rows + rows[:20], SCHEMA)


def presence(rows):
    at = defaultdict(set)
    for r in rows:
        if r[2]:
            at[r[1], r[2]].add(DAY.index(r[0]))
    return at


def test_stays_and_changes(spark):
    rows, df = made_up_boards(spark)
    stays, changes = [], set()
    for (scraper, job), on in presence(rows).items():
        runs = [v for v in sorted(on) if v - 1 not in on]
        for n, first in enumerate(runs, 1):
            last = next(v for v in range(first, len(DAY)) if v + 1 not in on)
            stays.append((scraper, job, n, DAY[first], DAY[last], last - first + 1, last == len(DAY) - 1))
        changes |= {(DAY[v], DAY[v - 1], scraper, job, "added" if v in on else "dropped") for v in range(1, len(DAY)) if (v in on) != (v - 1 in on)}
    assert sorted(map(tuple, boards.board_stays(df).collect())) == sorted(stays)
    found = boards.board_diff(df).collect()
    assert len(found) == len(changes) and {tuple(r)[:5] for r in found} == changes
    there = {(r[0], r[1], r[2], r[3], r[7]) for r in rows}
    assert all((r.published_at if r.change == "added" else r.previous_at, r.scraper, r.job_id, r.title, r.url) in there for r in found)
    per = {at: sum(DAY.index(at) in on for on in presence(rows).values()) for at in DAY}
    for before, at in zip(DAY, DAY[1:]):
        assert per[at] == per[before] + sum((r.change == "added") * 2 - 1 for r in found if r.published_at == at)


def test_reposts_name_the_latest_earlier_posting(spark):
    # One wording under many ids: ties in time go to the smallest id, and a posting that ends as another starts is not earlier.
    spans = {"5": (0, 1), "4": (0, 1), "3": (1, 1), "new": (2, 2), "same": (1, 2), "later": (3, 5), "\uffee": (4, 4), "last": (5, 5)}
    rows = [(DAY[v], "s", job, "  Tutor " if v % 2 else "TUTOR", None, "d", None, "u") for job, (a, b) in spans.items() for v in range(a, b + 1)]
    rows += [(DAY[5], "other", "x", "Tutor", None, "d", None, "u"), (DAY[5], "s", "y", "Tutor", "", "d", None, "u"), (DAY[5], "s", "", "Tutor", None, "d", None, "u")]
    want = set()
    for b, (first, _) in spans.items():
        earlier = sorted((-last, a) for a, (_, last) in spans.items() if last < first)
        if earlier:
            want.add(("s", b, DAY[first], earlier[0][1], DAY[-earlier[0][0]]))
    got = boards.reposted_postings(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_board_history(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert all(job(df).count() == 0 for job in (boards.board_diff, boards.board_stays, boards.reposted_postings))


def test_pay_reads_amounts_from_text(spark):
    rows = [("s", None, "1, 2, 1", "$10 - $1,200.50 a year"), ("s", None, "1", "$30"), ("s", None, "1", "$ 5"), ("s", None, "1, x, 99999999999999999999", "from $40. Then more"),
            ("s", "lab", "1", "$20 an HOUR"), ("s", "lab", "1", None), ("s", "lab", None, "$9"), ("s", "lab", "-1", "$7.5/hour, $6")]
    got = reports.pay_by_keyword_group(spark.createDataFrame(rows, "scraper string, remote_or_lab string, kw_idx string, salary string")).collect()
    assert {tuple(r) for r in got} == {("s", None, 1, "year", 3, 30.0, 40.0), ("s", None, 2, "year", 1, 10.0, 1200.5), ("s", "lab", 1, "hour", 1, 20.0, 20.0),
                                       ("s", "lab", -1, "hour", 1, 6.0, 7.5)}
