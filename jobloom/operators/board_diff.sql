-- Postings on exactly one of two neighbouring board versions.
WITH v AS (
  SELECT published_at, lag(published_at) OVER (ORDER BY published_at) AS previous_at
  FROM (SELECT DISTINCT published_at FROM published_boards)),
p AS (
  SELECT published_at, scraper, job_id, min({'title': title, 'url': url}) AS shown
  FROM published_boards WHERE job_id <> '' GROUP BY ALL)
SELECT v.published_at, v.previous_at, a.scraper, a.job_id, 'added' AS change, a.shown.title AS title, a.shown.url AS url
FROM v JOIN p a USING (published_at)
WHERE v.previous_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p b WHERE b.published_at = v.previous_at AND b.scraper = a.scraper AND b.job_id = a.job_id)
UNION ALL
SELECT v.published_at, v.previous_at, b.scraper, b.job_id, 'dropped', b.shown.title, b.shown.url
FROM v JOIN p b ON b.published_at = v.previous_at
WHERE NOT EXISTS (
  SELECT 1 FROM p a WHERE a.published_at = v.published_at AND a.scraper = b.scraper AND a.job_id = b.job_id)
