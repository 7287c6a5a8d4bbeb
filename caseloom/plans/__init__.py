"""Release jobs: one staging job per source, followed by the merge into the registry."""
