-- One row per row id: the latest version by load time, ties to the larger delivery.
SELECT * FROM allocation_facts
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, delivery_id DESC) = 1
