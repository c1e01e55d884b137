-- Plays per season credited to a later calendar year.
SELECT season,
       count(*) AS plays,
       count(*) FILTER (WHERE year(game_date) > season) AS next_year_plays,
       CAST(count(*) FILTER (WHERE year(game_date) > season) AS DOUBLE) / count(*) AS share
FROM plays
GROUP BY season
