"""Algorithms that allocate impressions to variables subject to caps."""
