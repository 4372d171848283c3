SELECT productId,
       (timeStamp * 3600000) - ((timeStamp * 3600000) % 86400000 + 86400000) % 86400000 AS timeStamp,
       productDiscountPct + cartDiscountPct > 25 AS deepDiscount,
       CAST(count(*) FILTER (WHERE actionCode IN (0, 1, 2)) AS BIGINT) AS viewCount,
       CAST(count(*) FILTER (WHERE actionCode = 1) AS BIGINT) AS cartCount,
       CAST(count(*) FILTER (WHERE actionCode = 2) AS BIGINT) AS purchaseCount
FROM activity_archive
GROUP BY 1, 2, 3
