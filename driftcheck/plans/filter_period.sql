-- December 2025 final-allocation rows outside the internal product line.
SELECT * FROM allocation_facts
WHERE dataset = 'alloc_final' AND period = '2025-12-01' AND product_line <> 'internal'
