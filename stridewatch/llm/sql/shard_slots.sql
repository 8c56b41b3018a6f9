SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM (
    SELECT *, CAST((2 * sum(size) OVER (ORDER BY doc_id) - size) * 24 // (2 * sum(size) OVER ()) AS INTEGER) AS shard
    FROM (SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents)
)
