"""Reports on reps, loads, tracking and the queue, implemented as DataFrame transformations."""
