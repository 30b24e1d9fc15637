"""Operators that prepare text and embeddings for LLM training. The rest of the library does not depend on them."""
