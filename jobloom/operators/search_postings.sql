-- One hit per (site posting row, query of its feed) when a prepared term occurs in its title or description.
WITH q AS (SELECT DISTINCT ON (source, channel, query_pos) source, channel, query_pos, terms FROM search_queries),
qt AS (
  SELECT source, channel, query_pos,
         list_filter(list_transform(terms, lambda t: lower(CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                                                         THEN substring(t, 2, length(t) - 2) ELSE t END)),
                     lambda t: t <> '') AS pt
  FROM q)
SELECT p.source, p.channel, qt.query_pos, 0 AS page_no, p.row_pos, p.job_id, p.title, p.posted_date, p.url
FROM site_postings p JOIN qt ON qt.source = p.source AND qt.channel = p.channel
WHERE len(list_filter(qt.pt, lambda t: coalesce(contains(lower(p.title), t), false)
                                  OR coalesce(contains(lower(p.description), t), false))) > 0
