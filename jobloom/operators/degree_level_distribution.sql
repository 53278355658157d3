-- Stored postings per source and assigned degree level, with the share of the source.
SELECT source, ai_degree_level, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM description_store GROUP BY source, ai_degree_level
