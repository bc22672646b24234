"""LLM training data preparation: extraction, language ID, deduplication, mixing and tokenization.

Nothing else in docketry imports this package.
"""
