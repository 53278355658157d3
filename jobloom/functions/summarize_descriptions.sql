-- White space collapsed; over 500 characters cut at the last space in the cut, with an ellipsis.
WITH f AS (
  SELECT source, job_id, description,
         trim(regexp_replace(description, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+', ' ', 'g'), ' ') AS flat
  FROM description_store),
c AS (SELECT *, left(flat, 500) AS cut FROM f)
SELECT source, job_id,
  CASE WHEN description IS NULL OR description = '' THEN ''
       WHEN length(flat) <= 500 THEN flat
       WHEN contains(cut, ' ') THEN left(cut, length(cut) - strpos(reverse(cut), ' ')) || '…'
       ELSE cut || '…' END AS summary
FROM c
