SELECT * FROM (VALUES
    ('1_under_1k', 'Under $1k'),
    ('2_1k_to_5k', '$1k – $5k'),
    ('3_5k_to_10k', '$5k – $10k'),
    ('4_10k_to_25k', '$10k – $25k'),
    ('5_25k_to_50k', '$25k – $50k'),
    ('6_50k_to_100k', '$50k – $100k'),
    ('7_over_100k', 'Over $100k')
) AS bands (goal_bucket, goal_bucket_label)
