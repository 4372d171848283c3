SELECT productId, referrer, timeStamp, viewCount, cartCount, purchaseCount
FROM (
  SELECT *, row_number() OVER (PARTITION BY productId, referrer, timeStamp ORDER BY batchId DESC) AS rn
  FROM rollup_changelog
)
WHERE rn = 1
