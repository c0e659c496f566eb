"""Business logic for the data lake, written as DataFrame transformations."""
