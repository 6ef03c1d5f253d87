"""DataFrame-to-DataFrame operators.  Each works on batch and streaming input unless noted."""
