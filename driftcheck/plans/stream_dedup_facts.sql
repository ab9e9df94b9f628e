-- Every distinct snapshot row once.
SELECT DISTINCT * FROM allocation_facts
