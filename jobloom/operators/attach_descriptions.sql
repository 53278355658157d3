-- Staged rows with the stored description, summary and education; no analysis columns.
SELECT s.scraper, s.remote_or_lab, s.job_id, s.title, d.description, d.summary, d.education_requirements,
       CAST(NULL AS VARCHAR) AS ai_summary, CAST(NULL AS VARCHAR) AS ai_education_requirements,
       CAST(NULL AS VARCHAR) AS ai_degree_level
FROM staged_listings s LEFT JOIN description_store d ON d.source = s.scraper AND d.job_id = s.job_id
