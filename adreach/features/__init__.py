"""Text features: term extraction, the TF-IDF estimator, feature assembly and SVD."""
