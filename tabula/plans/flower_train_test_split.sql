-- Hash split of the distinct flower ids: u from md5('42:' || id), train below 0.8.
SELECT flower_id, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS side
FROM (SELECT flower_id, CAST(('0x' || substr(md5('42:' || CAST(flower_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM (SELECT DISTINCT flower_id FROM flowers))
