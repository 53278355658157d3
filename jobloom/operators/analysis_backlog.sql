-- Per source: rows waiting for analysis, answered, failed and still waiting.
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
  
),
e AS (
  SELECT s.source, s.job_id,
         EXISTS (SELECT 1 FROM p WHERE p.source = s.source AND p.job_id = s.job_id) AS counts,
         EXISTS (SELECT 1 FROM analysis_responses a WHERE a.source = s.source AND a.job_id = s.job_id) AS resp
  FROM description_store s WHERE length(s.description) > 100 AND s.ai_summary IS NULL)
SELECT d.source,
       CAST(count(e.job_id) AS BIGINT) AS eligible,
       CAST(count(*) FILTER (WHERE e.counts) AS BIGINT) AS answered,
       CAST(count(*) FILTER (WHERE e.resp AND NOT e.counts) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE e.job_id IS NOT NULL AND NOT e.resp) AS BIGINT) AS waiting
FROM (SELECT DISTINCT source FROM description_store) d LEFT JOIN e ON e.source = d.source
GROUP BY d.source
