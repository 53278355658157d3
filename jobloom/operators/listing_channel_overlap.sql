-- Postings a source stages under at least two channels.
SELECT scraper, job_id, list_sort(list_distinct(list(remote_or_lab))) AS channels, count(*) AS n_rows
FROM staged_listings
WHERE coalesce(job_id, '') <> '' AND remote_or_lab IS NOT NULL
GROUP BY scraper, job_id
HAVING count(DISTINCT remote_or_lab) >= 2
