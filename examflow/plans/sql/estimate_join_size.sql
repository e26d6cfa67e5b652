WITH l AS (SELECT content_item_id AS k, count(*) AS n FROM responses GROUP BY 1),
r AS (SELECT content_item_id AS k, count(*) AS n FROM item_versions GROUP BY 1),
i AS (SELECT coalesce(sum(l.n * r.n), 0) AS inner_rows FROM l JOIN r ON l.k = r.k),
lo AS (SELECT coalesce(sum(n), 0) AS n FROM l WHERE k IS NULL OR k NOT IN (SELECT k FROM r WHERE k IS NOT NULL)),
ro AS (SELECT coalesce(sum(n), 0) AS n FROM r WHERE k IS NULL OR k NOT IN (SELECT k FROM l WHERE k IS NOT NULL))
SELECT 'inner' AS join_type, CAST(inner_rows AS BIGINT) AS "rows" FROM i
UNION ALL SELECT 'left', CAST(inner_rows + lo.n AS BIGINT) FROM i, lo
UNION ALL SELECT 'right', CAST(inner_rows + ro.n AS BIGINT) FROM i, ro
UNION ALL SELECT 'full', CAST(inner_rows + lo.n + ro.n AS BIGINT) FROM i, lo, ro
