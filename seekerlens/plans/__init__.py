"""Query plan building blocks that stay balanced under heavy key skew."""
