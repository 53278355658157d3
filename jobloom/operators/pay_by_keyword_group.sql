-- Medians of the lowest and highest amount per feed, keyword number and pay unit.
WITH s AS (
  SELECT row_number() OVER () AS rid, scraper, remote_or_lab, kw_idx,
         CASE WHEN contains(lower(salary), 'hour') THEN 'hour' ELSE 'year' END AS pay_unit,
         list_transform(regexp_extract_all(salary, '\$[0-9][0-9,]*(?:\.[0-9]+)?'),
                        lambda a: CAST(replace(substr(a, 2), ',', '') AS DOUBLE)) AS amounts
  FROM staged_listings),
k AS (
  SELECT DISTINCT rid, scraper, remote_or_lab, pay_unit, list_min(amounts) AS low, list_max(amounts) AS high,
         TRY_CAST(n AS BIGINT) AS kw_number
  FROM (SELECT *, unnest(string_split(kw_idx, ', ')) AS n FROM s WHERE len(amounts) > 0)
  WHERE regexp_full_match(n, '-?[0-9]+'))
SELECT scraper, remote_or_lab, kw_number, pay_unit, count(*) AS listings,
       median(low) AS median_low, median(high) AS median_high
FROM k WHERE kw_number IS NOT NULL GROUP BY scraper, remote_or_lab, kw_number, pay_unit
