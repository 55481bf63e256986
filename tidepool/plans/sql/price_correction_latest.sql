-- One effective correction per exact product name: latest updated_at, ties to the highest id.
SELECT product_name, delta, updated_at, correction_id
FROM price_corrections
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY updated_at DESC, correction_id DESC) = 1
