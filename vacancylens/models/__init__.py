"""Models that impute missing posting data or separate effects that are confounded in descriptive reports."""
