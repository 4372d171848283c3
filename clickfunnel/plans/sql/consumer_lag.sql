WITH bounds AS (
  SELECT topic, "partition", min("offset") AS min_offset, max("offset") + 1 AS end_offset
  FROM activity_topic
  WHERE topic = 'promo-activity'
  GROUP BY topic, "partition"
), stored AS (
  SELECT topic, "partition", max(until_offset) AS stored
  FROM offset_ledger
  WHERE topic = 'promo-activity'
  GROUP BY topic, "partition"
), r AS (
  SELECT b.topic, b."partition", b.end_offset,
         CASE WHEN s.stored IS NULL OR s.stored < b.min_offset THEN b.min_offset ELSE s.stored END AS start_offset
  FROM bounds b LEFT JOIN stored s ON b.topic = s.topic AND b."partition" = s."partition"
)
SELECT topic, "partition", start_offset, end_offset, end_offset - start_offset AS lag FROM r
