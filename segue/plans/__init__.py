"""Query plan building blocks that bound task size: staging, and skew-resistant joins and ranking."""
