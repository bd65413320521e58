"""Question answering over an index of document passages."""
