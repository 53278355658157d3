-- The store with parsed results written into the three analysis columns.
WITH p AS (
  WITH r AS (
    SELECT source, job_id, CAST(content AS JSON) AS j FROM analysis_responses
    WHERE status = 'succeeded' AND content IS NOT NULL AND json_valid(content)),
  b AS (
    SELECT source, job_id, list_filter(CAST(j AS JSON[]), lambda x: x->>'type' = 'tool_use') AS tools
    FROM r WHERE json_type(j) = 'ARRAY'),
  i AS (SELECT source, job_id, tools[1]->'input' AS inp FROM b WHERE len(tools) > 0)
  SELECT source, job_id,
    CASE WHEN list_contains(coalesce(json_keys(inp), []), 'summary') THEN inp->>'summary' ELSE '' END AS summary,
    CASE WHEN list_contains(coalesce(json_keys(inp), []), 'education_requirements') THEN inp->>'education_requirements' ELSE '' END AS education_requirements,
    CASE WHEN list_contains(coalesce(json_keys(inp), []), 'degree_level') THEN inp->>'degree_level' ELSE '' END AS degree_level
  FROM i
  
)
SELECT s.job_id, s.source, s.description, s.summary, s.education_requirements,
       CASE WHEN p.job_id IS NOT NULL THEN p.summary ELSE s.ai_summary END AS ai_summary,
       CASE WHEN p.job_id IS NOT NULL THEN p.education_requirements ELSE s.ai_education_requirements END AS ai_education_requirements,
       CASE WHEN p.job_id IS NOT NULL THEN p.degree_level ELSE s.ai_degree_level END AS ai_degree_level,
       s.deleted, s.fetched_date
FROM description_store s LEFT JOIN p ON p.source = s.source AND p.job_id = s.job_id
