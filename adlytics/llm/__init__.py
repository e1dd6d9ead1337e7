"""Text-corpus operators for language-model training data: each module holds one operator."""
