-- The board with summary replaced by the store's summary where a store row matches.
WITH board AS (
WITH s AS (
    SELECT *, lower(regexp_replace(posted_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS t
    FROM staged_listings),
  n AS (
    SELECT *, CASE WHEN regexp_full_match(split_part(t, ' ', 1), '[0-9]{1,16}')
                   THEN CAST(split_part(t, ' ', 1) AS BIGINT) END AS n FROM s),
  d AS (
    SELECT *,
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
    END AS posted_on FROM n),
  b AS (
    SELECT title, organization, department, location, remote, strftime(posted_on, '%m/%d/%Y') AS posted_date,
           kw, kw_idx, url, salary, category, employment_type, job_id, remote_or_lab, description, summary,
           education_requirements, scraper,
           CAST(length(kw_idx) - length(replace(kw_idx, ',', '')) + 1 AS BIGINT) AS kw_num,
           CASE WHEN regexp_full_match(split_part(kw_idx, ', ', 1), '-?[0-9]{1,18}')
                THEN CAST(split_part(kw_idx, ', ', 1) AS BIGINT) END AS kw_idx1
    FROM d WHERE posted_on >= DATE '2026-06-30' - 90)
  SELECT *, CAST(rank() OVER (ORDER BY kw_idx1 ASC NULLS LAST, kw_num DESC NULLS LAST,
                              scraper COLLATE "C" ASC NULLS LAST, remote_or_lab COLLATE "C" ASC NULLS LAST,
                              job_id COLLATE "C" ASC NULLS LAST) AS BIGINT) AS rank
  FROM b
  
)
SELECT b.title, b.organization, b.department, b.location, b.remote, b.posted_date, b.kw, b.kw_idx, b.url,
       b.salary, b.category, b.employment_type, b.job_id, b.remote_or_lab, b.description,
       CASE WHEN s.job_id IS NOT NULL THEN s.summary ELSE b.summary END AS summary,
       b.education_requirements, b.scraper, b.kw_num, b.kw_idx1, b.rank
FROM board b LEFT JOIN description_store s ON s.source = b.scraper AND s.job_id = b.job_id
