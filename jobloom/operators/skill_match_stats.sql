-- Stored rows overall, with any skill flag, and per flag (case variants share one flag); zero flags omitted.
WITH s AS (SELECT row_number() OVER () AS rid, description FROM description_store),
m AS (
  SELECT DISTINCT s.rid, 'has_' || lower(k.skill) AS measure
  FROM s JOIN skill_terms k ON regexp_matches(s.description, '(?i)\b' || regexp_escape(k.skill) || '\b'))
SELECT 'total' AS measure, CAST(count(*) AS BIGINT) AS postings FROM s
UNION ALL
SELECT 'any_skill', CAST(count(DISTINCT rid) AS BIGINT) FROM m
UNION ALL
SELECT measure, CAST(count(*) AS BIGINT) FROM m GROUP BY measure
