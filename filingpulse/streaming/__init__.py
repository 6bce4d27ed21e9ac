"""Structured Streaming jobs over the live topic: counters, running totals,
leaderboards, the live-versus-normal comparison and the parsed visit table."""
