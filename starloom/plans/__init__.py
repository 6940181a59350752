"""Load plans: the steps that load raw feeds into the warehouse and maintain its tables."""
