"""Pure DataFrame transformations for ingesting scraped text: normalization, worklists and merges."""
