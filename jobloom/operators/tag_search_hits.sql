-- Identified hits with their query's keyword number and label.
WITH q AS (SELECT DISTINCT ON (source, channel, query_pos) * FROM search_queries),
h AS (SELECT * FROM search_hits WHERE coalesce(title, '') <> '' OR coalesce(job_id, '') <> ''),
p AS (SELECT DISTINCT h.source, h.channel, h.query_pos FROM h JOIN q USING (source, channel, query_pos) WHERE NOT q.grouped),
n AS (SELECT *, row_number() OVER (PARTITION BY source, channel ORDER BY query_pos) AS num FROM p),
l AS (
  SELECT q.source, q.channel, q.query_pos,
         CASE WHEN q.grouped THEN CAST(q.kw_idx AS VARCHAR) ELSE CAST(n.num AS VARCHAR) END AS kw_idx,
         CASE WHEN q.grouped THEN '[' || array_to_string(q.terms, ' | ') || ']' ELSE q.terms[1] END AS kw
  FROM q LEFT JOIN n USING (source, channel, query_pos))
SELECT h.hit_uid, h.source, h.channel, h.query_pos, h.page_no, h.row_pos, h.captured_at, h.title,
       h.organization, h.department, h.location, h.url, h.salary, h.category, h.posted_date, h.priority,
       h.employment_type, h.job_id, l.kw_idx, l.kw
FROM h JOIN l USING (source, channel, query_pos)
