"""Text operators that prepare web-scale corpora for language-model training."""
