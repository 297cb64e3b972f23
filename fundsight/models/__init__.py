"""MLlib models of campaign success and funding amounts.

Campaigns with identical predictor values are pre-aggregated into one weighted row (a cell). Training therefore scans
the campaigns once, and the optimizer iterates over the cells, whose count plateaus as the data grows.
"""
