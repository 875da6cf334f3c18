-- uses: fills_in_utc
SELECT tid, fill_time, utc_time,
       if(epoch_us(utc_time) BETWEEN 1230768000000000 AND 4102444800000000,
          epoch_us(utc_time), NULL) AS epoch_micros,
       strftime(utc_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso_utc,
       fill_time::DATE + (fill_time::TIME > TIME '16:00')::INT AS cut_day,
       cut_day - CASE isodow(cut_day) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS business_day
FROM fills_in_utc
