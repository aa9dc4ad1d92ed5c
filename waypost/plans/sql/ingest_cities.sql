-- The last good line of each city. With a comma appended, a line is a sequence of fields that each end in one.
WITH split AS (
    SELECT line_no, line_text, regexp_extract_all(line_text || ',', ' *("([^"]|"")*" *|[^ ",][^,]*)?,') AS fields
    FROM city_csv_lines
), bare AS (
    SELECT line_no, [trim(field[:-2], ' ') FOR field IN fields] AS fields
    FROM split
    WHERE len(fields) = 4 AND array_to_string(fields, '') = line_text || ','
), unquoted AS (
    SELECT line_no, [if(field LIKE '"%', trim(replace(field[2:-2], '""', '"'), ' '), field) FOR field IN fields] AS v
    FROM bare
)
SELECT v[1] AS city, try_cast(v[2] AS DOUBLE) AS latitude, try_cast(v[3] AS DOUBLE) AS longitude,
       nullif(v[4], '') AS timezone
FROM unquoted
WHERE city <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND regexp_full_match(v[2], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(v[3], '-?[0-9]+(\.[0-9]+)?')
QUALIFY row_number() OVER (PARTITION BY city ORDER BY line_no DESC) = 1
