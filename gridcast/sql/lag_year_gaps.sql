-- Top-ranked rows whose previous qualifying row is not from the year before.
WITH t AS (
  SELECT regexp_replace(Name, '^\s+|\s+$', '', 'g') AS Name, FantPos, Year, source_file, source_row
  FROM season_totals
  WHERE FantPos IN ('RB', 'WR', 'QB') AND PosRank IS NOT NULL AND PosRank <= 75
), l AS (
  SELECT *, lag(Year) OVER (PARTITION BY FantPos, Name ORDER BY Year, source_file, source_row) AS prev_year
  FROM t
)
SELECT Name, FantPos, Year, CAST(prev_year AS INTEGER) AS prev_year,
       CAST(Year - prev_year AS INTEGER) AS gap
FROM l
WHERE prev_year IS NOT NULL AND prev_year <> Year - 1
