-- Board order over staged rows; rank is 1 plus the rows strictly before.
WITH r AS (
  SELECT *, CAST(length(kw_idx) - length(replace(kw_idx, ',', '')) + 1 AS BIGINT) AS kw_num,
         CASE WHEN regexp_full_match(split_part(kw_idx, ', ', 1), '-?[0-9]{1,18}')
              THEN CAST(split_part(kw_idx, ', ', 1) AS BIGINT) END AS kw_idx1
  FROM staged_listings)
SELECT CAST(rank() OVER (ORDER BY kw_idx1 ASC NULLS LAST, kw_num DESC NULLS LAST,
                         scraper COLLATE "C" ASC NULLS LAST, remote_or_lab COLLATE "C" ASC NULLS LAST,
                         job_id COLLATE "C" ASC NULLS LAST) AS BIGINT) AS rank,
       scraper, remote_or_lab, job_id, title, kw_idx, kw_num, kw_idx1
FROM r
