-- Player-years with more than one row, and whether those rows disagree.
WITH d AS (
  SELECT *, count(*) AS n FROM season_totals GROUP BY ALL
)
SELECT player_id, Year, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM d
GROUP BY 1, 2
HAVING sum(n) > 1
