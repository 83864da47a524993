"""Change data capture (CDC): publish row changes to topics and apply them to replicas."""
