"""Search URLs of the crawl work table."""

from pyspark.sql import Column, functions as F


def form_encode(s: Column) -> Column:
    """UTF-8 form encoding: space as '+', letters, digits and '_.-~' kept, every
    other byte as uppercase %XX.  Spark's encoder keeps '*' and escapes '~', so
    both are corrected."""
    return F.replace(F.replace(F.url_encode(s), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(base_url: Column, kw_param: Column, terms: Column, page_no: Column) -> Column:
    """``base_url?<kw_param>=<terms joined by ' OR ', form-encoded>`` plus
    ``&page=N`` for pages after the first."""
    query = F.array_join(terms, " OR ")
    page = F.when(page_no > 0, F.concat(F.lit("&page="), page_no.cast("string"))).otherwise(F.lit(""))
    return F.concat(base_url, F.lit("?"), kw_param, F.lit("="), form_encode(query), page)
