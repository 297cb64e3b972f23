SELECT *, date_trunc('month', launched_date)::DATE AS launched_month FROM raw_campaigns
