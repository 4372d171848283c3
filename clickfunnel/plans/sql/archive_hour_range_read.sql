SELECT timeStamp, productId, userId, referrer, retailPrice, productDiscountPct, cartDiscountPct,
       actionCode, marginPct, eventMillis
FROM activity_archive
WHERE timeStamp >= 494064 AND timeStamp < 494088
