-- Search hits with a non-empty title or job id.
SELECT * FROM search_hits WHERE coalesce(title, '') <> '' OR coalesce(job_id, '') <> ''
