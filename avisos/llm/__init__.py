"""Training-data operators: quality, duplicates, leaks, mixing, tokens, chat and URL rules."""
