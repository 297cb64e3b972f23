"""Crowdfunding campaign analytics on Apache Spark: from crawled shards to marts, audits and models."""
