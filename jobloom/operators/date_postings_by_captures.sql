-- When each posting went up: the earliest date stated by or equal to the day of any capture.
WITH s AS (
  SELECT source, job_id, CAST(captured_at AS DATE) AS day,
         lower(regexp_replace(posted_date, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g')) AS t
  FROM search_hits WHERE job_id <> ''),
n AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(t, ' ', 1), '[0-9]{1,16}')
                 THEN CAST(split_part(t, ' ', 1) AS BIGINT) END
            * CASE WHEN t LIKE '%day ago%' OR t LIKE '%days ago%' THEN 1
                   WHEN t LIKE '%week ago%' OR t LIKE '%weeks ago%' THEN 7
                   WHEN t LIKE '%month ago%' OR t LIKE '%months ago%' THEN 30 END AS back FROM s),
stated AS (
  SELECT *, CASE WHEN t = 'yesterday' THEN day - 1
                 WHEN back IS NOT NULL THEN day - CAST(least(back, day - DATE '0001-01-01') AS INTEGER)
                 WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE)
            END AS named FROM n)
SELECT source, job_id, CAST(min(least(coalesce(named, day), day)) AS DATE) AS posted_on, min(day) AS first_seen, max(day) AS last_seen
FROM stated GROUP BY source, job_id
