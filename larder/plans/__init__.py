"""Jobs: each reads the tables under one folder and runs an operator chain with its parameters."""
