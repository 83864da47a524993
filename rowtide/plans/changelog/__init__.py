"""History, audit and monitoring jobs built on the row log and the change topic."""
