-- A wall time is daylight time only if reading it as standard time doesn't give it back, while
-- reading it as daylight time does.
SELECT *, if(
    timezone('America/Chicago', timezone('UTC', fill_time + INTERVAL 6 HOUR)) <> fill_time
    AND timezone('America/Chicago', timezone('UTC', fill_time + INTERVAL 5 HOUR)) = fill_time,
    fill_time + INTERVAL 5 HOUR, fill_time + INTERVAL 6 HOUR
) AS utc_time
FROM fills
