-- Site postings matching the keyword queries, merged per posting, excluded titles dropped,
-- posted within 90 days of 2026-06-30, ranked best first.
WITH hits AS (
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
  
),
q AS (SELECT DISTINCT ON (source, channel, query_pos) * FROM search_queries),
p AS (SELECT DISTINCT h.source, h.channel, h.query_pos FROM hits h JOIN q USING (source, channel, query_pos)
      WHERE NOT q.grouped AND (coalesce(h.title, '') <> '' OR coalesce(h.job_id, '') <> '')),
n AS (SELECT *, row_number() OVER (PARTITION BY source, channel ORDER BY query_pos) AS num FROM p),
l AS (SELECT q.source, q.channel, q.query_pos,
             CASE WHEN q.grouped THEN CAST(q.kw_idx AS VARCHAR) ELSE CAST(n.num AS VARCHAR) END AS kw_idx
      FROM q LEFT JOIN n USING (source, channel, query_pos)),
t AS (SELECT h.*, l.kw_idx,
             row_number() OVER (PARTITION BY h.source, h.channel, h.job_id ORDER BY h.query_pos, h.row_pos) AS rn
      FROM hits h JOIN l USING (source, channel, query_pos)
      WHERE coalesce(h.title, '') <> '' OR coalesce(h.job_id, '') <> ''),
m AS (SELECT source, channel, job_id, array_to_string(list(kw_idx ORDER BY rn), ', ') AS kw_idx
      FROM t GROUP BY ALL),
f AS (SELECT m.source, m.channel, m.job_id, t.title, t.posted_date, m.kw_idx
      FROM m JOIN t ON t.source = m.source AND t.channel = m.channel AND t.job_id = m.job_id AND t.rn = 1
      WHERE t.title IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM exclusion_stems e WHERE regexp_matches(lower(t.title), lower(e.pattern)))),
s AS (SELECT *, lower(regexp_replace(posted_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS t FROM f),
nn AS (SELECT *, CASE WHEN regexp_full_match(split_part(t, ' ', 1), '[0-9]{1,16}')
                      THEN CAST(split_part(t, ' ', 1) AS BIGINT) END AS n FROM s),
d AS (SELECT *,
  CASE WHEN posted_date IS NULL THEN NULL
       WHEN t = 'today' THEN DATE '2026-06-30'
       WHEN t = 'yesterday' THEN DATE '2026-06-30' - 1
       WHEN contains(t, 'day ago') OR contains(t, 'days ago') THEN
            CASE WHEN n IS NOT NULL THEN DATE '2026-06-30' - CAST(least(n, 739796) AS INTEGER) ELSE DATE '2026-06-30' END
       WHEN contains(t, 'week ago') OR contains(t, 'weeks ago') THEN
            CASE WHEN n IS NOT NULL THEN DATE '2026-06-30' - CAST(least(n * 7, 739796) AS INTEGER) ELSE DATE '2026-06-30' END
       WHEN contains(t, 'month ago') OR contains(t, 'months ago') THEN
            CASE WHEN n IS NOT NULL THEN DATE '2026-06-30' - CAST(least(n * 30, 739796) AS INTEGER) ELSE DATE '2026-06-30' END
       ELSE coalesce(CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END, DATE '2026-06-30')
  END AS posted_on
      FROM nn),
r AS (SELECT source, channel, job_id, title, posted_on, kw_idx,
             CAST(length(kw_idx) - length(replace(kw_idx, ',', '')) + 1 AS BIGINT) AS kw_num,
             CASE WHEN regexp_full_match(split_part(kw_idx, ', ', 1), '-?[0-9]{1,18}')
                  THEN CAST(split_part(kw_idx, ', ', 1) AS BIGINT) END AS kw_idx1
      FROM d WHERE posted_on >= DATE '2026-06-30' - 90)
SELECT *, CAST(rank() OVER (ORDER BY kw_idx1 ASC NULLS LAST, kw_num DESC NULLS LAST,
                            source COLLATE "C" ASC NULLS LAST, channel COLLATE "C" ASC NULLS LAST,
                            job_id COLLATE "C" ASC NULLS LAST) AS BIGINT) AS rank
FROM r
