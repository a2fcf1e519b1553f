WITH unlisted AS (
    SELECT product_id, count(*) AS n_reviews FROM finite ANTI JOIN product_catalog USING (product_id) GROUP BY ALL
)
SELECT unlisted.*, CASE WHEN count(*) = 1 THEN min(listed.product_id) END AS suggested_id
FROM unlisted LEFT JOIN product_catalog listed
    ON upper(trim(listed.product_id, ' "''')) = upper(trim(unlisted.product_id, ' "'''))
GROUP BY ALL
