"""Research analytics on the registry: cohort counts, distributions, extracts and survival analysis."""
