"""Data quality audits for the raw files, bronze tables and clean sales."""
