-- One analysis request per stored description over 100 characters with no summary yet, never withdrawn:
-- the first 4000 characters, the instruction followed by them, and the answer schema.
SELECT source, job_id, substring(description, 1, 4000) AS excerpt,
       'Read the job posting below. Summarise the role, state its education requirement and name the minimum degree level it asks for.' || chr(10) || chr(10) || 'Posting:' || chr(10) || substring(description, 1, 4000) AS prompt,
       '{"type":"object","properties":{"summary":{"type":"string","description":"Two or three sentences on the role."},"education_requirements":{"type":"string","description":"The education the posting asks for, or ''''."},"degree_level":{"type":"string","enum":["None stated","Associate","Bachelor","Master","Doctorate","Professional"]}},"required":["summary","education_requirements","degree_level"]}' AS answer_schema
FROM description_store
WHERE length(description) > 100 AND ai_summary IS NULL AND NOT coalesce(deleted, false)
