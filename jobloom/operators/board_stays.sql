-- Runs of consecutive board versions per posting.
WITH v AS (
  SELECT published_at, row_number() OVER (ORDER BY published_at) AS n, count(*) OVER () AS newest
  FROM (SELECT DISTINCT published_at FROM published_boards)),
p AS (
  SELECT DISTINCT scraper, job_id, published_at, n, newest
  FROM published_boards JOIN v USING (published_at) WHERE job_id <> ''),
starts AS (
  SELECT *, CASE WHEN lag(n) OVER (PARTITION BY scraper, job_id ORDER BY n) = n - 1 THEN 0 ELSE 1 END AS fresh FROM p),
runs AS (
  SELECT *, sum(fresh) OVER (PARTITION BY scraper, job_id ORDER BY n) AS stay_no FROM starts)
SELECT scraper, job_id, CAST(stay_no AS BIGINT) AS stay_no, min(published_at) AS first_at, max(published_at) AS last_at,
       count(*) AS versions, max(n) = max(newest) AS current
FROM runs GROUP BY scraper, job_id, stay_no
