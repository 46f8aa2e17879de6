"""Change data capture (CDC): producing, routing and decoding change messages."""
