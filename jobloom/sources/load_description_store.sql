-- The store with its typed columns.
SELECT CAST(job_id AS VARCHAR) AS job_id, source, description, summary, education_requirements,
       ai_summary, ai_education_requirements, ai_degree_level, CAST(deleted AS BOOLEAN) AS deleted,
       fetched_date
FROM description_store
