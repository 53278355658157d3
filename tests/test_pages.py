"""Fields of captured pages, read by the jobs' own parsers from hand-written pages."""

import pyarrow as pa
from jobloom.operators.extract import parse_detail_pages, parse_result_pages, small_batches

BASE = "https://jobs.example.org/find/"


def records(spark, layout, *pages):
    """Per page: whether it links on, and its records as dicts."""
    feeds = spark.createDataFrame([("s", "c", layout)], "source string, channel string, layout string")
    rows = [("s", "c", n, BASE, html) for n, html in enumerate(pages)]
    df = spark.createDataFrame(rows, "source string, channel string, page_no int, base_url string, html string")
    found = parse_result_pages(df, feeds, ["source", "channel", "page_no"]).orderBy("page_no").collect()
    return [(r.has_next, None if r.records is None else [x.asDict() for x in r.records]) for r in found]


def details(spark, *pages):
    df = spark.createDataFrame([("s", n, html) for n, html in enumerate(pages)], "source string, job_id int, html string")
    return parse_detail_pages(df, ["source", "job_id"]).orderBy("job_id").collect()


def pick(record, *names):
    return tuple(record[n] for n in names)


def test_cards(spark):
    full = """<div class="row record">
      <div class="col-sm-7"><a href="view?JobCode=101">Data <b>Analyst</b></a><br>
        North College<br>Dover, DE<br><span class="job-salary">$50,000</span></div>
      <div class="col-sm-5">Research<br>Posted 5 days ago<span class="addon-marker">Priority</span></div></div>
    <div class="row record"><div class="col-sm-5">Advert</div></div><a rel="next nofollow" href="?page=1">More</a>"""
    no_place = ('<div class="row record"><div class="col-sm-7"><a href="v?JobCode=7">T</a><br>Org<br><span class="job-salary">$1</span></div>'
                '<div class="col-sm-5">Cat | Posted Today</div></div><div class="row record extra"><div class="col-sm-7"><a href="v?JobCode=8">X</a></div></div>')
    untidy = ('<div class="row record"><div class="col-sm-7"></span><a href="v?JobCode=1">A &amp; <i>B</a><!-- note --><br>Org</div>'
              '<script>var x = "<div class=\\"row record\\">";</script></div>')
    (more, [one]), (last, [two]), (_, [three]), failed, blank = records(spark, "cards", full, no_place, untidy, None, "")
    names = "title", "organization", "location", "url", "salary", "category", "posted_date", "priority", "job_id", "row_pos"
    assert pick(one, *names) == ("DataAnalyst", "North College", "Dover, DE", BASE + "view?JobCode=101", "$50,000", "Research", "5 days ago", "Yes", "101", 0)
    assert (more, last) == (True, False)
    assert pick(two, "location", "salary", "category", "posted_date", "priority") == ("$1", "$1", "Cat", "Today", "No")
    assert pick(three, "title", "organization") == ("A &B", "Org")
    assert failed == (None, None) and blank == (False, [])


def test_tables(spark):
    table = """<table class="list cols-5"><tbody>
      <tr><td><time>3/05/2024</time></td><td><a href="/job/7">Tutor</a></td><td>7</td><td>Math</td><td>East</td></tr>
      <tr><td colspan="5">End of list</td></tr>
      <tr><td></td><td><a href="job/8">Aide</a></td><td></td><td></td><td></td></tr></tbody></table>"""
    (_, found), (_, none) = records(spark, "table", table, '<table class="cols-5"><tr><td>a</td></tr></table>')
    names = "row_pos", "title", "department", "location", "posted_date", "employment_type", "url", "job_id"
    assert [pick(r, *names) for r in found] == [(0, "Tutor", "Math", "East", "3/05/2024", "", "https://jobs.example.org/job/7", "7"),
                                                (1, "Aide", "", "", "", "", "https://jobs.example.org/job/8", "")]
    assert none == []


def test_grids(spark):
    grid = """<li class="ps_grid-row" id="HRS_AGNT_RSLT_I$0_row_0" onclick="go()">
      <span id="SCH_JOB_TITLE$0">Lab Aide, Job ID 55</span><span id="LOCATION$0">West</span></li>
    <li class="ps_grid-row" id="HRS_AGNT_RSLT_I$0_row_1">
      <span id="SCH_JOB_TITLE$1">Clerk, Job ID 56</span><span id="HRS_APP_JBSCH_I_HRS_JOB_OPENING_ID$1">99</span></li>
    <li class="ps_grid-row" id="other"><span id="SCH_JOB_TITLE$2">Not a row</span></li>"""
    [(_, found)] = records(spark, "grid", grid)
    assert [pick(r, "title", "job_id", "location", "url", "row_pos") for r in found] == [
        ("Lab Aide", "55", "West", BASE + "?JobCode=55", 0), ("Clerk", "99", "", "", 1)]


def test_descriptions(spark):
    ld = '<script type="application/ld+json">%s</script>'
    posting = ld % ('[{"@type": "JobPosting", "description": "<p>A</p><p>B</p>", "educationRequirements": [{"name": "BA"}, "", " MS "]}]')
    pages = ['<div id="jobStatement">S</div><div id="jobDesc">D</div>', '<div id="jobDesc"> </div><div id="job"></div><div id="mainContent">M</div>',
             '<div id="jobDesc">D</div><footer>Position <b>Deleted</b></footer>', ld % "{bad" + posting,
             ld % '{"@graph": [{"@type": "JobPosting", "description": "x"}]}', None]
    got = details(spark, *pages)
    assert [(r.description, r.deleted, r.resolved) for r in got] == [
        ("D\n\nS", False, True), ("M", False, True), ("", True, True), ("A B", False, True), ("", False, False), (None, None, None)]
    assert [(r.jsonld_found, r.jsonld_description, r.jsonld_education) for r in got[3:]] == [(True, "A B", "BA, MS"), (False, "", ""), (None, None, None)]


def test_the_first_body_place_wins_even_if_empty(spark):
    late, role, none = details(spark, '<div id="JobDescription">late</div><div class="x description"></div>', '<div role="article">a <b>b</b></div>', "<p>x")
    assert [(r.sel_matched, r.sel_text) for r in (late, role, none)] == [(2, ""), (6, "a b"), (None, "")]


def test_pages_are_read_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"n": list(range(100)), "html": ["<p>" * 1000] * 99 + ["<p>" * 9000]})
    pieces = list(small_batches(batch, 10_000))
    assert [n for piece in pieces for n in piece["n"].to_pylist()] == list(range(100))
    assert all(piece.nbytes <= 10_000 or piece.num_rows == 1 for piece in pieces)
