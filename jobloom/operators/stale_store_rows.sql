-- Stored descriptions whose (source, job_id) no staged row lists.
SELECT s.source, s.job_id, s.deleted, s.fetched_date
FROM description_store s
WHERE NOT EXISTS (SELECT 1 FROM staged_listings l WHERE l.scraper = s.source AND l.job_id = s.job_id)
