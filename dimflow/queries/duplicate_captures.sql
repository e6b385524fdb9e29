-- duplicate_captures: see the query of the same name.
SELECT dw_id, count(*) AS copies, max(dw_batch_id) AS dw_batch_id
FROM brand_changes GROUP BY dw_id HAVING count(*) > 1
