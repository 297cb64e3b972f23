SELECT * FROM raw_campaigns
