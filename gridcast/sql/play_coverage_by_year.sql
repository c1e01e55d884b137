-- Play records per calendar year next to the modelled season rows of that year.
WITH p AS (
  SELECT CAST(year(game_date) AS INTEGER) AS Year, count(*) AS play_records FROM plays GROUP BY 1
), s AS (
  SELECT Year,
         count(*) FILTER (WHERE FantPos IN ('RB', 'WR', 'QB')) AS season_rows,
         count(*) FILTER (WHERE FantPos IN ('RB', 'WR', 'QB') AND PosRank <= 75) AS top_rows
  FROM season_totals GROUP BY 1
)
SELECT coalesce(p.Year, s.Year) AS Year,
       coalesce(play_records, 0) AS play_records,
       coalesce(season_rows, 0) AS season_rows,
       coalesce(top_rows, 0) AS top_rows
FROM p FULL OUTER JOIN s ON p.Year = s.Year
