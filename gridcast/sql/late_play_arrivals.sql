-- Records reaching the feed more than 72 hours after kickoff, per season and week.
SELECT g.season, g.week,
       count(*) AS records,
       count(*) FILTER (WHERE p.ingested_at > g.kickoff_at + INTERVAL 72 HOUR) AS late,
       CAST(count(*) FILTER (WHERE p.ingested_at > g.kickoff_at + INTERVAL 72 HOUR) AS DOUBLE)
         / count(*) AS late_share,
       max(CAST(epoch_us(p.ingested_at) - epoch_us(g.kickoff_at) AS DOUBLE) / 3.6e9) AS max_delay_hours
FROM plays p JOIN games g ON p.game_id = g.game_id
GROUP BY g.season, g.week
