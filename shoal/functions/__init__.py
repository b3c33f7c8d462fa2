"""Column-level helpers: names, time, flags, depth, cells and uncertainty bins."""
