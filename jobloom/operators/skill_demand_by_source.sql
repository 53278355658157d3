-- Per source and skill: described live postings, those mentioning the skill, and their share.
WITH s AS (
  SELECT source, description FROM description_store
  WHERE description <> '' AND NOT coalesce(deleted, false)),
p AS (SELECT source, count(*) AS postings FROM s GROUP BY source),
m AS (
  SELECT s.source, k.skill_pos, count(*) AS matching
  FROM s JOIN skill_terms k ON regexp_matches(s.description, '(?i)\b' || regexp_escape(k.skill) || '\b')
  GROUP BY s.source, k.skill_pos)
SELECT p.source, k.skill, k.skill_pos, CAST(p.postings AS BIGINT) AS postings,
       CAST(coalesce(m.matching, 0) AS BIGINT) AS matching,
       coalesce(m.matching, 0) / p.postings AS share
FROM p CROSS JOIN skill_terms k
LEFT JOIN m ON m.source = p.source AND m.skill_pos = k.skill_pos
