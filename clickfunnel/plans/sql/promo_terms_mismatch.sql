WITH t AS (
  SELECT *,
         CASE WHEN productId % 7 = 0 THEN 25 WHEN productId % 5 = 0 THEN 20
              WHEN productId % 3 = 0 THEN 10 ELSE 0 END AS lpd,
         CASE WHEN productId % 2 = 0 THEN 30 WHEN productId % 5 = 0 THEN 25
              WHEN productId % 3 = 0 THEN 15 ELSE 10 END AS lm,
         CASE WHEN productId % 5 <> 0 THEN 100 WHEN productId % 3 <> 0 THEN 50
              WHEN productId % 2 <> 0 THEN 20 ELSE 10 END AS lmax
  FROM activity_archive
), b AS (
  SELECT timeStamp, productId, userId, referrer, retailPrice, productDiscountPct, cartDiscountPct,
         actionCode, marginPct, eventMillis,
         list_filter([
           CASE WHEN marginPct <> lm THEN 'margin' END,
           CASE WHEN productDiscountPct <> 0 AND productDiscountPct <> lpd THEN 'product_discount' END,
           CASE WHEN (productId % 5 = 0 AND cartDiscountPct NOT IN (0, 10))
                  OR (productId % 5 <> 0 AND cartDiscountPct NOT IN (0, 5)) THEN 'cart_discount' END,
           CASE WHEN retailPrice < 1 OR retailPrice > lmax THEN 'price' END
         ], lambda x: x IS NOT NULL) AS broken
  FROM t
)
SELECT * FROM b WHERE len(broken) > 0
