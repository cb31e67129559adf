"""Composite reports and ready-to-run jobs over a folder of survey tables."""
