SELECT set_key, member, coalesce(added.score, dumped.score) AS score, record_time AS written_at,
       CASE WHEN dumped.score IS NULL THEN 'inserted'
            WHEN added.score <> dumped.score THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM set_dump dumped
FULL JOIN (SELECT * FROM set_adds WHERE recency = 1) added USING (set_key, member)
