-- Per posting, the latest posting of the same wording that had left before it came.
WITH rows AS (
  SELECT scraper, job_id, published_at, organization, department, location,
         trim(regexp_replace(lower(title), '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS title
  FROM published_boards WHERE job_id <> ''),
span AS (SELECT scraper, job_id, min(published_at) AS first_at, max(published_at) AS last_at FROM rows GROUP BY ALL),
w AS (SELECT DISTINCT scraper, job_id, title, organization, department, location FROM rows),
pairs AS (
  SELECT b.scraper, b.job_id, sb.first_at, a.job_id AS previous_job_id, sa.last_at AS previous_last_at
  FROM w b JOIN w a ON a.scraper = b.scraper AND a.title IS NOT DISTINCT FROM b.title
    AND a.organization IS NOT DISTINCT FROM b.organization AND a.department IS NOT DISTINCT FROM b.department
    AND a.location IS NOT DISTINCT FROM b.location
  JOIN span sb ON sb.scraper = b.scraper AND sb.job_id = b.job_id
  JOIN span sa ON sa.scraper = a.scraper AND sa.job_id = a.job_id AND sa.last_at < sb.first_at)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY scraper, job_id ORDER BY previous_last_at DESC, previous_job_id) = 1
