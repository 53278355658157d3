"""Jobs without reference SQL compared with plain-Python versions of their rules."""

import json
import os
import re
from html import unescape

from jobloom import jobs
from tests.conftest import data_root
from tests.helpers import assert_same_bag

SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
QUALIFYING = re.compile(
    r"\b(?:degree|bachelor|bachelors|bachelor's|master|masters|master's|ph\.?\s?d\.?|doctorate|doctoral"
    r"|diploma|education|qualif\w+|ged|baccalaureate|undergraduate|graduate)\b", re.IGNORECASE)


def education(text, max_sentences=8):
    if not text:
        return ""
    found = [s.strip() for s in SENTENCE_END.split(text) if QUALIFYING.search(s)]
    return " ".join(found[:max_sentences])


def test_extract_education_matches_plain_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    store = spark.read.parquet(f"{folder}/description_store.parquet").select("source", "job_id", "description")
    want = [(r.source, r.job_id, education(r.description)) for r in store.collect()]
    got = jobs.extract_education(spark, folder)
    assert got.columns == ["source", "job_id", "education"]
    assert_same_bag([tuple(r) for r in got.collect()], want)
    assert any(w[2] for w in want)


def plain_page(html):
    """Description and withdrawn flag of a detail page, by regular expressions
    (enough for the tables' pages, whose divs are closed)."""
    posting = next((d for body in re.findall(r"<script type=.application/ld.json.>(.*?)</script>", html, re.S)
                    for d in readable(body) if isinstance(d, dict) and d.get("@type") == "JobPosting"), {})
    shown = re.sub(r"<!--.*?-->|<(script|style)\b.*?</\1>", "", html, flags=re.S)
    text = lambda markup: " ".join(t for t in (unescape(x).strip() for x in re.split(r"<[^>]*>", markup)) if t)

    def part(name):
        start = re.search(rf"<div[^>]*\bid=.{name}\W[^>]*>|<div[^>]*\bid=.{name}.>", shown)
        depth, end = 1, len(shown)
        for tag in re.finditer(r"<(/?)div\b[^>]*>", shown[start.end():] if start else ""):
            depth += -1 if tag[1] else 1
            if not depth:
                end = start.end() + tag.start()
                break
        return text(shown[start.end():end]) if start else ""

    deleted = any(x in text(shown).lower() for x in ("no longer an active posting", "position deleted"))
    body = "\n\n".join(filter(None, map(part, ("jobDesc", "jobStatement")))) or part("job") or part("mainContent") or text(posting.get("description") or "")
    return {"description": "" if deleted else body, "deleted": deleted, "resolved": deleted or body != ""}


def readable(body):
    try:
        data = json.loads(body)
    except ValueError:
        return []
    return data if isinstance(data, list) else [data]


def _first_resolving(folder, max_attempts=2):
    """Per (source, job_id): all keys, and the first attempt below the limit
    that resolved, with its page fields, computed row by row in Python."""
    import pyarrow.parquet as pq
    pages = pq.read_table(f"{folder}/detail_pages.parquet", columns=["source", "job_id", "attempt", "html"])
    keys, first = set(), {}
    for row in pages.to_pylist():
        key = (row["source"], row["job_id"])
        keys.add(key)
        page = plain_page(row["html"]) if row["html"] is not None else None
        if row["attempt"] < max_attempts and page and page["resolved"]:
            if key not in first or row["attempt"] < first[key][0]:
                first[key] = (row["attempt"], page)
    return keys, first


def test_fetch_outcomes_and_resolution_match_plain_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    keys, first = _first_resolving(folder)
    counts = {}
    for source, job_id in keys:
        c = counts.setdefault(source, [0, 0, 0, 0, 0])
        c[0] += 1
        hit = first.get((source, job_id))
        if hit is None:
            c[4] += 1
        elif hit[1]["deleted"]:
            c[3] += 1
        elif hit[0] == 0:
            c[1] += 1
        else:
            c[2] += 1
    got = jobs.detail_fetch_outcomes(spark, folder)
    assert got.columns == ["source", "n_keys", "first_try", "on_retry", "withdrawn", "unresolved"]
    assert_same_bag([tuple(r) for r in got.collect()], [(s, *c) for s, c in counts.items()])

    resolved = jobs.resolve_fetch_attempts(spark, folder)
    want = [(s, j, a, p["description"], p["deleted"]) for (s, j), (a, p) in first.items()]
    assert_same_bag([tuple(r) for r in resolved.collect()], want)
