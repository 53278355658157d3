-- Single-term queries numbered among those with identified hits.
WITH q AS (SELECT DISTINCT source, channel, query_pos FROM search_queries WHERE NOT grouped),
p AS (
  SELECT DISTINCT h.source, h.channel, h.query_pos FROM search_hits h JOIN q USING (source, channel, query_pos)
  WHERE coalesce(h.title, '') <> '' OR coalesce(h.job_id, '') <> ''),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, channel ORDER BY query_pos) AS BIGINT) AS kw_idx FROM p)
SELECT q.source, q.channel, q.query_pos, n.kw_idx FROM q LEFT JOIN n USING (source, channel, query_pos)
