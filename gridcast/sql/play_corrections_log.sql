-- Plays whose epa or wpa changed between deliveries, first and latest values.
SELECT play_uid,
       arg_min({'e': epa, 'w': wpa, 't': ingested_at}, ingested_at).e AS first_epa,
       arg_max({'e': epa, 'w': wpa, 't': ingested_at}, ingested_at).e AS last_epa,
       arg_min({'e': epa, 'w': wpa, 't': ingested_at}, ingested_at).w AS first_wpa,
       arg_max({'e': epa, 'w': wpa, 't': ingested_at}, ingested_at).w AS last_wpa,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(*) AS deliveries
FROM plays
GROUP BY play_uid
HAVING count(DISTINCT {'e': epa, 'w': wpa}) > 1
