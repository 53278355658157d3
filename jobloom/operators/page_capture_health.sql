-- Per feed: chains, page rows, failed pages, chains with missing page numbers, repeated captures.
WITH c AS (
  SELECT source, channel, chain_id, count(DISTINCT page_no) AS n, max(page_no) AS mx
  FROM result_pages GROUP BY ALL),
g AS (
  SELECT source, channel, count(*) AS chains, count(*) FILTER (WHERE n <> mx + 1) AS gapped_chains
  FROM c GROUP BY ALL),
d AS (
  SELECT source, channel, count(*) AS n_distinct
  FROM (SELECT DISTINCT source, channel, chain_id, page_no, captured_at, html FROM result_pages) GROUP BY ALL),
r AS (
  SELECT source, channel, count(*) AS pages, count(*) FILTER (WHERE html IS NULL) AS failed
  FROM result_pages GROUP BY ALL)
SELECT r.source, r.channel, g.chains, r.pages, r.failed, g.gapped_chains, r.pages - d.n_distinct AS repeated
FROM r JOIN g USING (source, channel) JOIN d USING (source, channel)
