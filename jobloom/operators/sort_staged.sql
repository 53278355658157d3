-- Per-source export position, text compared by code point, nulls first.
WITH k AS (
  SELECT *,
    CASE scraper WHEN 'campus_board' THEN kw ELSE kw_idx END AS k0,
    CASE scraper WHEN 'state_univ' THEN department ELSE NULL END AS k1
  FROM staged_listings)
SELECT scraper,
       CAST(rank() OVER (PARTITION BY scraper ORDER BY k0 COLLATE "C" ASC NULLS FIRST,
                                                  k1 COLLATE "C" ASC NULLS FIRST) AS BIGINT) AS pos,
       job_id, remote_or_lab, kw_idx, kw, department
FROM k
