-- The curated table that merging every replacement delivery converges to.
SELECT * FROM allocation_facts
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, delivery_id DESC) = 1
