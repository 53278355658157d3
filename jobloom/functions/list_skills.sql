-- The skills each stored description mentions as whole words, any case, in skill-list order.
SELECT s.source, s.job_id,
       coalesce((SELECT list(k.skill ORDER BY k.skill_pos) FROM skill_terms k
                 WHERE regexp_matches(s.description, '(?i)\b' || regexp_escape(k.skill) || '\b')),
                CAST([] AS VARCHAR[])) AS skills
FROM description_store s
