SELECT productId,
       CAST(CASE WHEN productId % 7 = 0 THEN 25 WHEN productId % 5 = 0 THEN 20
                 WHEN productId % 3 = 0 THEN 10 ELSE 0 END AS INTEGER) AS list_productDiscountPct,
       CAST(CASE WHEN productId % 2 = 0 THEN 30 WHEN productId % 5 = 0 THEN 25
                 WHEN productId % 3 = 0 THEN 15 ELSE 10 END AS INTEGER) AS list_marginPct,
       CAST(CASE WHEN productId % 5 = 0 THEN 10 ELSE 0 END AS INTEGER) AS list_minCartDiscountPct,
       CAST(CASE WHEN productId % 5 <> 0 THEN 100 WHEN productId % 3 <> 0 THEN 50
                 WHEN productId % 2 <> 0 THEN 20 ELSE 10 END AS INTEGER) AS list_maxRetailPrice
FROM (SELECT DISTINCT productId FROM activity_archive)
