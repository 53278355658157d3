-- Uncached staged postings, the most relevant row per (scraper, remote_or_lab, job_id).
WITH c AS (
  SELECT s.scraper, s.remote_or_lab, s.job_id, s.url,
         CAST(length(kw_idx) - length(replace(kw_idx, ',', '')) + 1 AS BIGINT) AS kw_num,
         CASE WHEN regexp_full_match(split_part(kw_idx, ', ', 1), '-?[0-9]{1,18}')
              THEN CAST(split_part(kw_idx, ', ', 1) AS BIGINT) END AS kw_idx1
  FROM staged_listings s
  WHERE coalesce(s.job_id, '') <> '' AND coalesce(s.url, '') <> ''
    AND NOT EXISTS (SELECT 1 FROM description_store d WHERE d.source = s.scraper AND d.job_id = s.job_id)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY scraper, remote_or_lab, job_id
                               ORDER BY kw_idx1 ASC NULLS LAST, kw_num DESC NULLS LAST, url COLLATE "C") AS rn
  FROM c)
SELECT scraper, remote_or_lab, job_id, url, kw_num, kw_idx1 FROM r WHERE rn = 1
