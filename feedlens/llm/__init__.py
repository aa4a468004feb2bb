"""Training-data preparation: archives, filtering, near duplicates, tokens."""
