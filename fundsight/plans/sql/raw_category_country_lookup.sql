SELECT * FROM raw_campaigns WHERE category = 'games/board games' AND country = 'GB'
