"""Fields of captured pages, chosen from their nodes with Spark expressions.

``nodes`` is a page's array of nodes (:mod:`jobloom.functions.nodes`): an
element's descendants are the slice behind it.  The text of an element is its
text nodes, joined without a separator in listings and by one space in
descriptions.  A field that is looked for and not found is ''.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import Column, functions as F

from jobloom.functions.text import WS_RUN, strip_ws

#: Fields of every record, whatever the layout; one that the layout lacks is null.
RECORD_FIELDS = ("row_pos", "title", "organization", "department", "location", "url",
                 "salary", "category", "posted_date", "priority", "employment_type", "job_id")

#: What the id of a grid item's span begins with, for each field.
GRID_SPANS = {
    "title": "SCH_JOB_TITLE",
    "opening": "HRS_APP_JBSCH_I_HRS_JOB_OPENING_ID",
    "location": "LOCATION",
    "department": "HRS_APP_JBSCH_I_HRS_DEPT_DESCR",
    "posted_date": "SCH_OPENED",
}

#: What a withdrawn posting's page says, in lower case.
WITHDRAWN = ("no longer an active posting", "position deleted")

#: Where a posting's body may be, in the order to look: attribute and value, all on div.
BODY_PLACES = (("class", "job-description"), ("class", "description"), ("id", "job-description"), ("class", "job-details"),
               ("class", "jobdescription"), ("role", "article"), ("id", "JobDescription"))

Test = Callable[[Column], Column]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def element(tag: str, **attributes: str) -> Test:
    """Elements of one name; ``class`` and ``rel`` hold the value as one of
    several words, other attributes are equal to it."""
    def test(node: Column) -> Column:
        found = node["tag"] == tag
        for name, value in attributes.items():
            name = name.rstrip("_")
            has = node["attrs"][name]
            found = found & (F.array_contains(F.split(has, WS_RUN), value) if name in ("class", "rel") else has == value)
        return found
    return test


def numbered(prefix: str) -> Test:
    """Elements whose id is the prefix, a dollar sign and a number."""
    return lambda node: node["attrs"]["id"].rlike(rf"\A{prefix}\$\d+\z")


def first(nodes: Column, test: Test) -> Column:
    return F.get(F.filter(nodes, test), F.lit(0))


def inside(nodes: Column, node: Column) -> Column:
    """All nodes below one of them; ``nodes`` must be the whole page."""
    return F.slice(nodes, node["at"] + 2, node["last"] - node["at"])


def texts(nodes: Column) -> Column:
    return F.transform(F.filter(nodes, lambda n: n["tag"] == ""), lambda n: n["text"])


def text_of(nodes: Column, node: Column, between: str = "") -> Column:
    return F.coalesce(F.array_join(texts(inside(nodes, node)), between), F.lit(""))


def record(**fields: Column) -> Column:
    kind = {"row_pos": "bigint"}
    return F.struct(*[fields.get(f, F.lit(None)).cast(kind.get(f, "string")).alias(f) for f in RECORD_FIELDS])


def item(values: Column, n: int) -> Column:
    return F.coalesce(F.get(values, F.lit(n)), F.lit(""))


def card_records(nodes: Column, base_url: Column) -> Column:
    """Cards are ``div`` elements of class exactly 'row record'.  Their left part
    holds link, organization, location and pay, their right part category and date."""
    def fields(card: Column, n: Column) -> Column:
        def chosen(part: Column) -> Column:
            link, pieces, children = part["link"], part["pieces"], part["children"]
            posted = item(F.filter(pieces, lambda p: p.contains("Posted")), 0)
            return record(
                row_pos=n, title=text_of(nodes, link), url=F.coalesce(link["attrs"]["link"], F.lit("")),
                job_id=F.coalesce(F.regexp_extract(link["attrs"]["href"], r"JobCode=(\d+)", 1), F.lit("")),
                organization=item(children, 1), location=item(children, 2), salary=text_of(nodes, part["pay"]),
                category=item(pieces, 0), posted_date=strip_ws(F.replace(posted, F.lit("Posted"), F.lit(""))),
                priority=F.when(text_of(nodes, part["marker"]).contains("Priority"), "Yes").otherwise("No"))

        def parts(side: Column) -> Column:
            left, right = side["left"], side["right"]
            children = F.transform(F.filter(inside(nodes, left), lambda c: c["up"] == left["at"]),
                                   lambda c: F.when(c["tag"] == "", c["text"]).otherwise(text_of(nodes, c)))
            pieces = F.transform(F.flatten(F.transform(texts(inside(nodes, right)), lambda t: F.split(t, r"\|"))), strip_ws)
            return bound(F.struct(
                first(inside(nodes, left), element("a")).alias("link"),
                first(inside(nodes, left), element("span", class_="job-salary")).alias("pay"), side["marker"].alias("marker"),
                F.filter(children, lambda c: c != "").alias("children"), F.filter(pieces, lambda p: p != "").alias("pieces")), chosen)

        return bound(inside(nodes, card), lambda body: bound(F.struct(
            first(body, element("div", class_="col-sm-7")).alias("left"), first(body, element("div", class_="col-sm-5")).alias("right"),
            first(body, element("span", class_="addon-marker")).alias("marker")), parts))

    return F.transform(F.filter(nodes, lambda n: (n["tag"] == "div") & (n["attrs"]["class"] == "row record")), fields)


def table_records(nodes: Column, base_url: Column) -> Column:
    """Rows of five or more cells in the first body of the first ``cols-5`` table."""
    table = first(nodes, element("table", class_="cols-5"))
    body = bound(table, lambda t: first(inside(nodes, t), element("tbody")))
    rows = bound(body, lambda b: F.transform(F.filter(inside(nodes, b), element("tr")), lambda row: F.filter(inside(nodes, row), element("td"))))

    def fields(cells: Column, n: Column) -> Column:
        cell = lambda k: F.get(cells, F.lit(k))
        return bound(first(inside(nodes, cell(1)), element("a")), lambda link: record(
            row_pos=n, posted_date=text_of(nodes, first(inside(nodes, cell(0)), element("time"))), title=text_of(nodes, link),
            url=F.coalesce(link["attrs"]["link"], F.lit("")), job_id=text_of(nodes, cell(2)), department=text_of(nodes, cell(3)),
            location=text_of(nodes, cell(4)), employment_type=F.lit("")))

    return F.transform(F.filter(rows, lambda cells: F.size(cells) >= 5), fields)


def grid_records(nodes: Column, base_url: Column) -> Column:
    """List items with a row id; each field is the first span with the field's id."""
    def fields(entry: Column, n: Column) -> Column:
        def chosen(found: Column) -> Column:
            in_title = F.regexp_extract(found["title"], r"(?U),\s*Job ID\s+(\d+)$", 1)
            title = F.when(in_title == "", found["title"]).otherwise(strip_ws(F.regexp_replace(found["title"], r"(?U),\s*Job ID\s+\d+$", "")))
            job_id = F.when(found["opening"] != "", found["opening"]).otherwise(in_title)
            linked = (F.coalesce(entry["attrs"]["onclick"], F.lit("")) != "") & (job_id != "")
            return record(row_pos=n, title=title, job_id=job_id, department=found["department"], location=found["location"],
                          posted_date=found["posted_date"],
                          url=F.when(linked, F.concat(F.coalesce(base_url, F.lit("")), F.lit("?JobCode="), job_id)).otherwise(""))

        spans = F.filter(inside(nodes, entry), element("span"))
        return bound(spans, lambda all_spans: bound(F.struct(*[
            text_of(nodes, first(all_spans, numbered(prefix))).alias(field)
            for field, prefix in GRID_SPANS.items()]), chosen))

    entries = F.filter(nodes, lambda n: element("li", class_="ps_grid-row")(n) & n["attrs"]["id"].rlike(r"\AHRS_AGNT_RSLT_I\$\d+_row_\d+\z"))
    return F.transform(entries, fields)


LAYOUTS = {"cards": card_records, "table": table_records, "grid": grid_records}


def page_records(layout: Column, nodes: Column, base_url: Column) -> Column:
    """A result page's records that have a title or an id, in page order; none
    for an unknown layout, null for a failed fetch."""
    found: Optional[Column] = None
    for name, records in LAYOUTS.items():
        found = F.when(layout == name, records(nodes, base_url)) if found is None else found.when(layout == name, records(nodes, base_url))
    kept = F.filter(found, lambda r: (r["title"] != "") | (r["job_id"] != ""))
    return F.when(nodes.isNotNull(), F.coalesce(kept, F.array().cast(f"array<{record_type()}>")))


def record_type() -> str:
    return "struct<" + ",".join(f"{f}:{'bigint' if f == 'row_pos' else 'string'}" for f in RECORD_FIELDS) + ">"


def has_next_link(nodes: Column) -> Column:
    return F.coalesce(F.exists(nodes, lambda n: F.coalesce(element("a", rel="next")(n), F.lit(False))), F.lit(False))


def withdrawn(nodes: Column) -> Column:
    said = F.lower(F.array_join(texts(nodes), " "))
    return said.contains(WITHDRAWN[0]) | said.contains(WITHDRAWN[1])


def part_text(nodes: Column, part: str) -> Column:
    """Text of the first ``div`` with an id."""
    return bound(first(nodes, element("div", id=part)), lambda found: text_of(nodes, found, " "))


def description(nodes: Column, embedded: Column) -> Column:
    """The posting's body: its description and statement, else its job or main
    part, else the embedded posting's description."""
    named = F.array_join(F.filter(F.array(part_text(nodes, "jobDesc"), part_text(nodes, "jobStatement")), lambda t: t != ""), "\n\n")
    filled = lambda text: F.nullif(text, F.lit(""))
    return F.coalesce(filled(named), filled(part_text(nodes, "job")), filled(part_text(nodes, "mainContent")), embedded, F.lit(""))


def body_place(nodes: Column) -> Column:
    """Number (from 1) of the first place in ``BODY_PLACES`` that the page has, and the text there."""
    found = F.array(*[F.struct(F.lit(n).alias("matched"), first(nodes, element("div", **{name: value})).alias("node"))
                      for n, (name, value) in enumerate(BODY_PLACES, 1)])
    return bound(F.get(F.filter(found, lambda p: p["node"].isNotNull()), F.lit(0)),
                 lambda p: F.struct(p["matched"].alias("matched"), text_of(nodes, p["node"], " ").alias("text")))
