"""Models trained on event data for bidding, recommendation and planning."""
