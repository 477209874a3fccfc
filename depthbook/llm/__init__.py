"""Preparation of language-model training data: quality and toxicity scoring,
near-duplicate detection, source mixing, tokenization, page text extraction,
conversation formatting and nearest-neighbour search over embeddings."""
