"""Jobs and queries composed from the operators, over a folder of source tables."""
