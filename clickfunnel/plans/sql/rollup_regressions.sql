WITH d AS (
  SELECT DISTINCT batchId, productId, referrer, timeStamp, viewCount, cartCount, purchaseCount
  FROM rollup_changelog
), l AS (
  SELECT *,
         lag(batchId) OVER w AS previous_batchId,
         lag(viewCount) OVER w AS previous_viewCount,
         lag(cartCount) OVER w AS previous_cartCount,
         lag(purchaseCount) OVER w AS previous_purchaseCount
  FROM d
  WINDOW w AS (PARTITION BY productId, referrer, timeStamp ORDER BY batchId)
)
SELECT productId, referrer, timeStamp, batchId, previous_batchId, viewCount, previous_viewCount
FROM l
WHERE previous_batchId IS NOT NULL
  AND (viewCount < previous_viewCount OR cartCount < previous_cartCount OR purchaseCount < previous_purchaseCount)
