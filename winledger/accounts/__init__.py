"""Account ownership hierarchies, deduplication and territory assignment."""
