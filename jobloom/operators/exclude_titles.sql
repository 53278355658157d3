-- Staged rows whose lower-cased title matches no lower-cased exclusion pattern.
SELECT scraper, job_id, kw_idx, kw, title, organization, department, location, remote, posted_date,
       url, salary, category, employment_type, remote_or_lab, description, summary, education_requirements
FROM staged_listings s
WHERE title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM exclusion_stems e WHERE regexp_matches(lower(s.title), lower(e.pattern)))
