-- Departures per station, ISO weekday and local hour, over a relation named fact.
SELECT location_signature,
       CAST(isodow(timezone('Europe/Stockholm', timezone('UTC', advertised_time))) AS INTEGER) AS weekday,
       CAST(hour(timezone('Europe/Stockholm', timezone('UTC', advertised_time))) AS INTEGER) AS hour,
       count(*) AS n_departures,
       count(*) FILTER (WHERE canceled) AS n_cancelled
FROM fact
WHERE activity_type = 'Avgang'
GROUP BY ALL
