"""Text preprocessing for LLMs: cleaning, scoring, deduplication, mixing and tokenization."""
