"""Message topics: consuming, decoding, routing and publishing."""
