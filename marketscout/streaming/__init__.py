"""Structured Streaming versions of the cleaning, vote, supply and change-feed jobs."""
