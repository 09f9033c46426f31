"""Models trained on the graph, user profiles and follow events."""
