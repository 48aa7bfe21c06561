"""Text and embedding operators for preparing training corpora at scale."""
