SELECT * FROM raw_campaigns WHERE launched_date BETWEEN DATE '2019-03-15' AND DATE '2020-02-14'
