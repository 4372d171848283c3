WITH bounds AS (
  SELECT topic, "partition", min("offset") AS min_offset
  FROM activity_topic
  WHERE topic = 'promo-activity'
  GROUP BY topic, "partition"
), stored AS (
  SELECT topic, "partition", max(until_offset) AS stored
  FROM offset_ledger
  WHERE topic = 'promo-activity'
  GROUP BY topic, "partition"
), r AS (
  SELECT b."partition",
         CASE WHEN s.stored IS NULL OR s.stored < b.min_offset THEN b.min_offset ELSE s.stored END AS start_offset
  FROM bounds b LEFT JOIN stored s ON b.topic = s.topic AND b."partition" = s."partition"
)
SELECT t.topic, t."partition", t."offset", t."key", t."value", t."timestamp"
FROM activity_topic t JOIN r ON t."partition" = r."partition"
WHERE t.topic = 'promo-activity' AND t."offset" >= r.start_offset
