"""Model-based alternatives to the marts' fixed rules, and imputation of missing raw values."""
