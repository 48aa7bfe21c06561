"""DataFrame -> DataFrame operators that serve batch and streaming alike."""
