"""Domain-independent operators that Spark lacks, designed for heavily skewed keys."""
