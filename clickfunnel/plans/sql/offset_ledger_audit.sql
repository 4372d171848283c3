WITH r AS (
  SELECT DISTINCT topic, "partition", from_offset, until_offset
  FROM offset_ledger
  WHERE from_offset < until_offset
), m AS (
  SELECT *, max(until_offset) OVER (
           PARTITION BY topic, "partition" ORDER BY from_offset, until_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM r
)
SELECT topic, "partition", m AS from_offset, from_offset AS until_offset, 'gap' AS kind FROM m WHERE from_offset > m
UNION ALL
SELECT topic, "partition", from_offset, least(until_offset, m) AS until_offset, 'overlap' AS kind FROM m WHERE from_offset < m
