WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
grams AS (
    SELECT *, lag(word) OVER text || ' ' || word AS pair, lag(word, 2) OVER text || ' ' || pair AS triple
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS n1,
           count(pair) OVER (PARTITION BY pair) - count(pair) OVER (PARTITION BY pair, doc_id) AS n2,
           count(triple) OVER (PARTITION BY triple) - count(triple) OVER (PARTITION BY triple, doc_id) AS n3
    FROM grams),
scored AS (
    SELECT doc_id, least(place, 3) - (n1 > 0)::INTEGER - (n2 > 0)::INTEGER - (n3 > 0)::INTEGER AS backoffs,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER text WHEN n2 > 0 THEN n2 / lag(n1) OVER text
                WHEN n1 > 0 THEN n1 / n0 ELSE 1 / (n0 + 1) END AS ratio
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
       avg(ln(ratio) + backoffs * ln(0.4)) AS mean_log_score, avg((backoffs = 0)::INTEGER) AS seen_share
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
