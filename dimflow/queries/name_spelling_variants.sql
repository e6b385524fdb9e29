-- name_spelling_variants: see the query of the same name.
SELECT id, lower(trim(name, ' ')) AS normalized_name, count(DISTINCT name) AS spellings, count(*) AS rows
FROM brand_changes WHERE name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT name) > 1
