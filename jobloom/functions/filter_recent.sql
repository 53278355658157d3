-- Staged rows posted on or after 2026-06-30 minus 90 days, dates as MM/dd/yyyy.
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
  END AS posted_on FROM n)
SELECT scraper, remote_or_lab, job_id, title, strftime(posted_on, '%m/%d/%Y') AS posted_date
FROM d WHERE posted_on >= DATE '2026-06-30' - 90
