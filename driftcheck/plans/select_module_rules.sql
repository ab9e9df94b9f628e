-- Rules of the allocation pipeline's final transform, matched exactly.
SELECT * FROM threshold_rules WHERE pipeline = 'allocation' AND module = 'final_transform'
