"""Lazy DataFrame operators: selection, labelling, reports, data quality, estimates."""
