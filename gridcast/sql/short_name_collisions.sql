-- Short names carried by several distinct full names in one position and year.
WITH t AS (
  SELECT *, regexp_replace(Name, '^\s+|\s+$', '', 'g') AS tname FROM season_totals
  WHERE FantPos IN ('RB', 'WR', 'QB')
), k AS (
  SELECT *, replace(substr(tname, 1, 1) || ' '
               || coalesce(nullif(regexp_extract(tname, '\s+[\p{L}\p{M}\p{N}_]+', 0), ''), 'NA'),
               '  ', '.') AS joinname
  FROM t
)
SELECT FantPos, Year, joinname, count(DISTINCT tname) AS names, count(*) AS rows
FROM k
GROUP BY 1, 2, 3
HAVING count(DISTINCT tname) >= 2
