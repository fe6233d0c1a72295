"""Sources: the six input tables, report directory trees, CSV URL lists and past summary files."""
