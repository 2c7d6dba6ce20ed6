"""DataFrame operators for control charts and the skew-resistant building blocks they use."""
