-- One listing per (source, channel, job_id): keywords joined in hit order, other columns of the first hit.
WITH t AS (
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
  
),
o AS (
  SELECT t.*, f.kw_sep,
         row_number() OVER (PARTITION BY t.source, t.channel, t.job_id
                            ORDER BY query_pos, page_no, row_pos, captured_at, hit_uid) AS rn
  FROM t JOIN (SELECT DISTINCT ON (source, channel) source, channel, kw_sep FROM search_feeds) f
    USING (source, channel)),
a AS (
  SELECT source, channel, job_id,
         array_to_string(list(kw_idx ORDER BY rn), ', ') AS kw_idx,
         list(kw ORDER BY rn) AS kws, any_value(kw_sep) AS kw_sep
  FROM o GROUP BY source, channel, job_id)
SELECT a.source, a.channel, a.job_id, a.kw_idx, replace(array_to_string(a.kws, chr(1)), chr(1), a.kw_sep) AS kw, o.title, o.organization, o.department, o.location,
       o.url, o.salary, o.category, o.posted_date, o.priority, o.employment_type, o.query_pos, o.page_no,
       o.row_pos
FROM a JOIN o ON o.source = a.source AND o.channel = a.channel AND o.job_id = a.job_id AND o.rn = 1
