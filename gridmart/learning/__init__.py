"""Models trained on the readings. Spark reduces the history to small aggregates, and solvers only use those."""
