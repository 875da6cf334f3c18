SELECT mark_date, row_number() OVER (PARTITION BY mark_date ORDER BY cap_rank, mark_id)::INT
           AS place,
       symbol, name, volume, cap_rank
FROM daily_marks WHERE source = 'aggregator' AND cap_rank IS NOT NULL QUALIFY place <= 10
