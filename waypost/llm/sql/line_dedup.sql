-- Each document without the lines that at least eight sources have.
WITH numbered AS (SELECT row_number() OVER () AS row_no, * FROM documents),
lines AS MATERIALIZED (
    SELECT row_no, doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT row_no, doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM numbered)
    )
),
boilerplate AS (
    SELECT trimmed, true AS gone FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 8
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') END AS text
FROM lines LEFT JOIN boilerplate USING (trimmed)
GROUP BY row_no, doc_id
