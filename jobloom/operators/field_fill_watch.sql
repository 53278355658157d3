-- Per feed, day and field: listings with a value, against the seven days before.
WITH cells AS (
  UNPIVOT (SELECT DISTINCT hit_uid, source, channel, CAST(captured_at AS DATE) AS day, title, organization, department, location,
                  url, salary, category, posted_date, priority, employment_type, job_id FROM search_hits)
  ON title, organization, department, location, url, salary, category, posted_date, priority, employment_type, job_id
  INTO NAME field VALUE cell),
daily AS (
  SELECT source, channel, day, field, count(*) AS listings, count(*) FILTER (cell <> '') AS filled
  FROM cells GROUP BY ALL)
SELECT source, channel, day, field, listings, filled, filled / listings AS share,
       (SELECT sum(b.filled) / sum(b.listings) FROM daily b
        WHERE b.source = d.source AND b.channel = d.channel AND b.field = d.field
          AND b.day BETWEEN d.day - 7 AND d.day - 1) AS share_before
FROM daily d
