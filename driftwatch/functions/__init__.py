"""Column expressions: labels, times, numbers, control limits and mergeable statistics."""
