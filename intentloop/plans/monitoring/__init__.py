"""Label-free data quality and drift monitoring for live traffic."""
