-- The curated snapshot a stream of upserts converges to: latest version of every row id.
SELECT * FROM allocation_facts
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, delivery_id DESC) = 1
