"""Models trained on existing graph data to identify likely gaps."""
