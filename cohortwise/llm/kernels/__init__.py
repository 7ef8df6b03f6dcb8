"""Array kernels that run within a single task on one bounded batch or block."""
