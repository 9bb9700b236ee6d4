"""DataFrame operators that Spark lacks, or whose built-in equivalents send a hot key to a single task."""
