-- kw_num: commas in kw_idx plus one; kw_idx1: first ', ' entry as an integer.
SELECT scraper, remote_or_lab, job_id, kw_idx,
       CAST(length(kw_idx) - length(replace(kw_idx, ',', '')) + 1 AS BIGINT) AS kw_num,
       CASE WHEN regexp_full_match(split_part(kw_idx, ', ', 1), '-?[0-9]{1,18}')
            THEN CAST(split_part(kw_idx, ', ', 1) AS BIGINT) END AS kw_idx1
FROM staged_listings
