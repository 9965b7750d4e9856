"""DataFrame operators that Spark lacks, designed to avoid processing a hot key in a single task."""
