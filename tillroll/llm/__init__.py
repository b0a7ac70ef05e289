"""Training-data operators: formatting, filtering, de-duplication, scoring and tokenising of text."""
