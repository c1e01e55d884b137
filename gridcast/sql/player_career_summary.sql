-- Span of seasons, qualifying seasons and mean points per game per name and position.
WITH t AS (
  SELECT *, regexp_replace(Name, '^\s+|\s+$', '', 'g') AS tname FROM season_totals
)
SELECT tname AS Name, FantPos,
       CAST(min(Year) AS INTEGER) AS first_year,
       CAST(max(Year) AS INTEGER) AS last_year,
       count(DISTINCT Year) AS seasons,
       count(DISTINCT Year) FILTER (WHERE PosRank IS NOT NULL AND PosRank <= 75) AS qualifying,
       avg(PPRPG) FILTER (WHERE PPRPG IS NOT NULL AND NOT isnan(PPRPG)) AS mean_pprpg
FROM t
GROUP BY 1, 2
