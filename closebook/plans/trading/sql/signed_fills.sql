SELECT *, if(side = 'S', -1, 1) * coalesce(last_fill_quantity, 0)::HUGEINT AS signed_quantity,
       signed_quantity * coalesce(last_fill_price, 0) AS signed_cost,
       coalesce(side = 'S', false) AS sells
FROM fills
