"""The text classifier: feature extraction, training, scoring, evaluation and explanations."""
