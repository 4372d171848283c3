SELECT *, productDiscountPct + cartDiscountPct > 25 AS deepDiscount
FROM activity_archive
