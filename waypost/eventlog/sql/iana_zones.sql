-- The IANA time zone names, without the abbreviations and retired names that ICU adds to them.
SELECT name
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND name NOT IN ('Canada/East-Saskatchewan', 'Factory', 'US/Pacific-New')
  AND (length(name) <> 3
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
