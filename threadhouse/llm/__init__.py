"""Jobs for preparing language-model training text: cleaning, deduplication, mixing, encoding."""
