"""Models trained on the cleaned sales data, each evaluated on a holdout period."""
