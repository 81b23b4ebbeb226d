"""Models trained on playlist data that go beyond count-based statistics."""
