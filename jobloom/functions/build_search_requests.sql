-- One search URL per feed, query and result page 0..2: terms joined by ' OR ', form-encoded (space as '+').
WITH f AS (SELECT DISTINCT ON (source, channel) * FROM search_feeds),
q AS (SELECT DISTINCT ON (source, channel, query_pos) * FROM search_queries),
pages AS (
  SELECT q.source, q.channel, q.query_pos, f.base_url, f.kw_param, q.terms,
         CAST(unnest(range(0, 3)) AS INTEGER) AS page_no
  FROM q JOIN f USING (source, channel))
SELECT source, channel, query_pos, page_no,
       base_url || '?' || kw_param || '=' || replace(url_encode(array_to_string(terms, ' OR ')), '%20', '+')
       || CASE WHEN page_no > 0 THEN '&page=' || CAST(page_no AS VARCHAR) ELSE '' END AS url
FROM pages
