"""The chargeback risk model: features, training, evaluation and explanations."""
